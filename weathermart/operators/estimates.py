"""Approximate statistics from sketches and samples, for cases where exact results would require a full table sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.decimals import exact_sum
from weathermart.operators.joins import broadcast_if_small, global_aggregate
from weathermart.operators.ordering import running_total
from weathermart.schemas import HOUR_KEY, MART_KEY, READINGS
from weathermart.settings import DEFAULTS, Settings

# A KLL sketch of this size has a rank error of about 0.3 percent.
QUANTILE_SKETCH_SIZE = 1000

# 2**15 registers take 32 KB at most and give a standard error of about 0.6 percent.
SKETCH_REGISTER_BITS = 15

_SAMPLE_BUCKET_BITS = 10


def estimate_reading_quantiles(hours: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate 5th, 50th and 95th percentiles per date and measure."""
    summaries = (
        F.struct(
            F.count(name).alias("readings"),
            F.min(name).alias("min_value"),
            F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max(name).alias("max_value"),
        ).alias(name)
        for name in READINGS
    )
    quantiles = (
        F.kll_sketch_get_quantile_double(
            "summary.sketch", F.lit(percentile / 100)
        ).alias(f"p{percentile:02d}")
        for percentile in (5, 50, 95)
    )
    return (
        hours.groupBy("date")
        .agg(*summaries)
        .unpivot("date", list(READINGS), "measure", "summary")
        .filter(F.col("summary.readings") > 0)
        .select(
            "date",
            "measure",
            "summary.readings",
            "summary.min_value",
            *quantiles,
            "summary.max_value",
        )
    )


def median_index(apps: DataFrame) -> DataFrame:
    """Compute each category's install index from approximate medians, which are more robust to outliers than means."""
    apps = apps.filter(F.col("installs").isNotNull())

    def approx_quantile(probability: float) -> Column:
        sketch = F.kll_sketch_agg_bigint("installs", QUANTILE_SKETCH_SIZE)
        return F.when(
            F.count("*") > 0,
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability)),
        )

    return (
        apps.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("apps"),
            approx_quantile(0.5).alias("median_installs"),
            approx_quantile(0.9).alias("p90_installs"),
        )
        .withColumn("overall_median", global_aggregate(apps, approx_quantile(0.5)))
        .withColumn("median_index", F.col("median_installs") / F.col("overall_median"))
    )


def build_load_sketches(hours: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of the distinct hours for each daily load."""
    return hours.groupBy(F.col("ingested_at").cast("date").alias("load_date")).agg(
        F.count("*").alias("load_rows"),
        F.hll_sketch_agg(F.xxhash64(*HOUR_KEY), SKETCH_REGISTER_BITS).alias("sketch"),
    )


def estimate_history_growth(sketches: DataFrame) -> DataFrame:
    """Return per-load and cumulative row counts and approximate distinct hour counts.

    The unpartitioned window processes only one sketch per date.
    """
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "load_date",
        "load_rows",
        F.sum("load_rows").over(cumulative_window).alias("total_rows"),
        F.hll_sketch_estimate("sketch").alias("load_hours"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_hours"
        ),
    )


def stratified_sample(
    facts: DataFrame,
    sampling_divisor: int = 10,
    min_sample_size: int = 30,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a deterministic, exact-size sample of each mart group, with the group's ``record_count`` on every row.

    The facts with the lowest id hashes are selected. A histogram of the hashes locates the bucket containing the
    cutoff. Facts in earlier buckets are selected with a filter, so only the cutoff bucket needs sorting.
    """
    group_cols = list(MART_KEY)
    candidates = (
        facts.dropna(subset=[*group_cols, "install_index"])
        .withColumn("lot", F.xxhash64("id", F.lit(seed)))
        .withColumn("bucket", F.shiftright("lot", 64 - _SAMPLE_BUCKET_BITS))
    )
    group_window = Window.partitionBy(*group_cols)
    group_size = F.col("record_count")
    bucket_size = F.col("count")
    remaining_quota = F.col("open_places")
    sample_size = F.least(
        group_size,
        F.greatest(F.ceil(group_size / sampling_divisor), F.lit(min_sample_size)),
    )
    cutoffs = (
        candidates.groupBy(*group_cols, "bucket")
        .count()
        .withColumn("record_count", F.sum(bucket_size).over(group_window))
        .withColumn(
            "open_places",
            sample_size
            - (F.sum(bucket_size).over(group_window.orderBy("bucket")) - bucket_size),
        )
        .filter(
            (group_size >= settings.min_group_rows)
            & remaining_quota.between(1, bucket_size)
        )
        .select(
            *group_cols,
            group_size,
            remaining_quota,
            F.col("bucket").alias("last_bucket"),
        )
    )
    candidates = candidates.join(broadcast_if_small(cutoffs), group_cols)
    below_cutoff = candidates.filter(F.col("bucket") < F.col("last_bucket"))
    cutoff_bucket = candidates.filter(
        F.col("bucket") == F.col("last_bucket")
    ).withColumn("one", F.lit(1))
    cutoff_sample = running_total(
        cutoff_bucket, group_cols, ["lot", "id"], "one"
    ).filter(F.col("weight_before") < remaining_quota)
    return below_cutoff.select(*facts.columns, group_size).unionByName(
        cutoff_sample.select(*facts.columns, group_size)
    )


def estimate_mart_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate each mart group's mean install index from a stratified sample."""
    return sample.groupBy(*MART_KEY, "record_count").agg(
        F.count("*").alias("sample_rows"),
        (exact_sum("install_index") / F.count("*")).alias("est_install_index"),
    )
