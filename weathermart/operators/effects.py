"""Estimate the effects of weather on each category's install index.

Results are only meaningful if the index varies from day to day. All operators exclude invalid and duplicate
facts, and none requires a category's facts to fit in a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.decimals import exact_sum
from weathermart.functions.linear import iterate_linear_recurrence
from weathermart.operators.facts import get_valid_facts
from weathermart.operators.joins import skew_join
from weathermart.operators.ordering import running_total
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.scratch import materialize

_DAILY_MEASURES = ("avg_temp_c", "total_precip_mm")
_MIN_POINTS = 3

# Treat two measures as collinear if their squared correlation is this close to 1, allowing for floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def compute_weather_lift(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the mean index, its standard error and its percentage of the category mean, per category and label."""
    count = F.col("record_count")
    total = F.col("index_sum")
    baseline = exact_sum("index_sum", over="PARTITION BY category") / F.sum(count).over(
        Window.partitionBy("category")
    )
    return (
        get_valid_facts(facts, "weather_label")
        .groupBy("category", "weather_label")
        .agg(
            F.count("*").alias("record_count"),
            exact_sum("install_index").alias("index_sum"),
            F.stddev_samp("install_index").alias("deviation"),
        )
        .select(
            "category",
            "weather_label",
            count,
            (total / count).alias("avg_install_index"),
            baseline.alias("category_baseline"),
            (F.col("deviation") / F.sqrt(count)).alias("std_error"),
        )
        .filter(F.col("weather_label").isNotNull() & (count >= settings.min_group_rows))
        .withColumn(
            "pct_of_baseline",
            100 * F.try_divide("avg_install_index", "category_baseline"),
        )
    )


def compute_index_correlations(facts: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of each category's index with temperature and with precipitation.

    Ranks are computed once per distinct value and joined back. Ties get their average rank.
    """
    group_cols = ["category", "measure"]
    points = materialize(
        get_valid_facts(facts, *_DAILY_MEASURES)
        .unpivot(
            ["category", F.col("install_index").alias("y")],
            list(_DAILY_MEASURES),
            "measure",
            "x",
        )
        .withColumn("y", F.when(F.col("x").isNotNull(), F.col("y")))
    )
    values = points.unpivot(group_cols, ["x", "y"], "axis", "value").filter(
        F.col("value").isNotNull()
    )
    value_counts = values.groupBy(*group_cols, "axis", "value").agg(
        F.count("*").alias("copies")
    )
    mean_rank = (F.col("weight_before") + (F.col("copies") + 1) / 2).alias("rank")
    ranks = running_total(
        value_counts, [*group_cols, "axis"], ["value"], "copies"
    ).select(*values.columns, mean_rank)

    for axis in ("x", "y"):
        axis_ranks = ranks.filter(F.col("axis") == axis).selectExpr(
            *group_cols, f"value AS {axis}", f"rank AS {axis}_rank"
        )
        points = skew_join(points, axis_ranks, [*group_cols, axis], "left")
    return points.groupBy(*group_cols).agg(
        F.count("x").alias("pairs"),
        _safe_corr("x", "y").alias("pearson"),
        _safe_corr("x_rank", "y_rank").alias("spearman"),
    )


def fit_city_adjusted_effects(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate the index per category and weather label, controlling for city effects by backfitting.

    Backfitting alternates between updating city effects from label effects and label effects from city effects.
    The two steps compose into a linear map on a category's few label effects. Its coefficients are sums over
    cities, so the facts are scanned once and the iterations run within a single row per category.
    """
    city_stats = (
        get_valid_facts(
            facts.filter(F.col("weather_label").isNotNull()), "weather_label"
        )
        .groupBy("category", "city", "weather_label")
        .agg(F.count("*").alias("facts"), F.sum("install_index").alias("total"))
        .groupBy("category", "city")
        .agg(
            F.collect_list(F.struct("weather_label", "facts", "total")).alias("cells"),
            F.sum("facts").alias("city_facts"),
            (F.sum("total") / F.sum("facts")).alias("city_mean"),
        )
    )
    # ``source_share`` is the source label's weight in a city's effect. The shares sum to 1 per city.
    is_same_label = F.col("weather_label") == F.col("other.weather_label")
    source_share = F.col("other.facts") / F.col("city_facts")
    couplings = (
        city_stats.select("*", F.inline("cells"))
        .withColumn("other", F.explode("cells"))
        .groupBy(
            "category",
            F.col("weather_label").alias("target"),
            F.col("other.weather_label").alias("source"),
        )
        .agg(
            F.sum(F.col("facts") * source_share).alias("coupling"),
            F.sum(F.when(is_same_label, F.col("facts"))).alias("facts"),
            F.sum(F.when(is_same_label, F.col("total"))).alias("total"),
            F.sum(
                F.when(
                    is_same_label, F.col("total") - F.col("facts") * F.col("city_mean")
                )
            ).alias("surplus"),
        )
    )
    is_diagonal = F.col("facts").isNotNull()
    label_fact_count = F.sum("facts").over(Window.partitionBy("category", "target"))
    categories = (
        couplings.withColumn("weight", F.col("coupling") / label_fact_count)
        .groupBy("category")
        .agg(
            F.collect_list(F.struct("source", "target", "weight")).alias("weights"),
            F.collect_list(
                F.when(is_diagonal, F.struct("target", "facts", "total", "surplus"))
            ).alias("labels"),
            (F.sum("total") / F.sum("facts")).alias("mean_index"),
        )
    )
    offset = F.map_from_arrays(
        "labels.target",
        F.transform("labels", lambda label: label["surplus"] / label["facts"]),
    )
    initial_effects = F.transform_values(offset, lambda _label, _value: F.lit(0.0))
    effects = F.element_at(
        iterate_linear_recurrence(
            initial_effects, F.col("weights"), iterations, offset
        ),
        -1,
    )
    return (
        categories.withColumn("effects", effects)
        .select("category", "mean_index", "effects", F.inline("labels"))
        .select(
            "category",
            F.col("target").alias("weather_label"),
            F.col("facts").alias("record_count"),
            "mean_index",
            (F.col("total") / F.col("facts")).alias("raw_index"),
            (F.col("mean_index") + F.col("effects")[F.col("target")]).alias(
                "adjusted_index"
            ),
        )
    )


def compute_weather_sensitivity(facts: DataFrame) -> DataFrame:
    """Regress each category's index on temperature and precipitation, solving least squares from the covariances.

    The coefficients and RMSE are null if there is no unique solution.
    """
    temp, precip, index = map(F.col, (*_DAILY_MEASURES, "install_index"))
    moments = (
        get_valid_facts(
            facts.filter(temp.isNotNull() & precip.isNotNull()), *_DAILY_MEASURES
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("record_count"),
            (_has_variance(temp) & _has_variance(precip)).alias("measures_vary"),
            *(
                F.avg(value).alias(f"mean_{name}")
                for name, value in {"t": temp, "r": precip, "i": index}.items()
            ),
            *(
                F.var_pop(value).alias(name)
                for name, value in {"tt": temp, "rr": precip, "ii": index}.items()
            ),
            F.covar_pop(temp, precip).alias("tr"),
            F.covar_pop(temp, index).alias("ti"),
            F.covar_pop(precip, index).alias("ri"),
        )
    )
    var_t, var_r, var_i, cov_tr, cov_ti, cov_ri = map(
        F.col, ("tt", "rr", "ii", "tr", "ti", "ri")
    )
    determinant = var_t * var_r - cov_tr * cov_tr
    is_full_rank = (
        (F.col("record_count") >= _MIN_POINTS)
        & F.col("measures_vary")
        & (determinant > _COLLINEARITY_TOLERANCE * var_t * var_r)
    )
    temp_coef = F.col("per_degree")
    precip_coef = F.col("per_mm")
    residual_variance = F.greatest(
        var_i - temp_coef * cov_ti - precip_coef * cov_ri, F.lit(0.0)
    )
    return moments.withColumns(
        {
            "per_degree": F.when(
                is_full_rank, (cov_ti * var_r - cov_ri * cov_tr) / determinant
            ),
            "per_mm": F.when(
                is_full_rank, (cov_ri * var_t - cov_ti * cov_tr) / determinant
            ),
        }
    ).select(
        "category",
        "record_count",
        (
            F.col("mean_i")
            - temp_coef * F.col("mean_t")
            - precip_coef * F.col("mean_r")
        ).alias("intercept"),
        temp_coef,
        precip_coef,
        F.when(is_full_rank, F.sqrt(residual_variance)).alias("rmse"),
    )


def _has_variance(value: Column | str) -> Column:
    return F.min(value) < F.max(value)


def _safe_corr(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if there are too few points or either column is constant.

    The built-in ``corr`` fails on a constant column in ANSI mode.
    """
    is_meaningful = (
        (F.count(x_col) >= _MIN_POINTS) & _has_variance(x_col) & _has_variance(y_col)
    )
    return F.when(
        is_meaningful,
        F.try_divide(
            F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
        ),
    )
