"""Stage the app catalogue and compute category metrics.

An install index is a group's installs per app divided by the installs per app of the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.decimals import (
    exact_total,
    rounded_mean,
    rounded_ratio,
    whole_sum,
)
from weathermart.functions.text import ascii_upper, normalise_text
from weathermart.operators.joins import broadcast_if_small, global_aggregate
from weathermart.operators.picking import last_per_key
from weathermart.schemas import APP_COLUMNS
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.scratch import materialize

_STAGING_SOURCE_COLUMNS = (
    "app",
    "category",
    "rating",
    "reviews",
    "installs",
    "type",
    "price",
)

# The install index as a ratio of integers.
_INDEX_NUMERATOR = "total_installs * catalogue.apps"
_INDEX_DENOMINATOR = "catalogue.total_installs * apps"


def clean_category(category: Column) -> Column:
    """Trim surrounding spaces from the category and uppercase its ASCII letters."""
    return ascii_upper(F.trim(category))


def deduplicate_by_installs(listings: DataFrame) -> DataFrame:
    """Keep the listing with the most installs per app, breaking ties by lowest id.

    Listings with no app name or null installs are dropped.
    """
    valid_listings = listings.filter(
        (F.col("app") != "") & F.col("installs").isNotNull()
    )
    return last_per_key(
        valid_listings, ["app"], ["installs", F.bitwise_not("id")]
    ).drop("id")


def clean_apps(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop listings with null installs, set out-of-range ratings and counts to null, and add an ``is_free`` flag."""
    rating, reviews, installs, price = map(
        F.col, ("rating", "reviews", "installs", "price")
    )
    is_free = (ascii_upper(F.col("type")) == "FREE") | (price == 0)
    return listings.filter(installs.isNotNull()).withColumns(
        {
            "category": clean_category(F.col("category")),
            "rating": F.when(rating.between(*settings.rating_range), rating),
            "reviews": F.when(reviews > 0, reviews),
            "installs": F.when(installs > 0, installs),
            "is_free": F.when(is_free, 1).otherwise(0),
            "price": F.coalesce(price, F.lit(0.0)),
        }
    )


def build_staged_apps(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate and clean the listings to get one row per app. Requires an ``id`` column."""
    return clean_apps(
        deduplicate_by_installs(listings.select("id", *_STAGING_SOURCE_COLUMNS)),
        settings,
    ).select(*APP_COLUMNS)


def compute_category_index(apps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each category's rating, installs, app count and install index, with one baseline per ``by`` group.

    Apps with null installs are excluded. Apps with a null category contribute to the baseline only.
    """
    totals = (
        _drop_null_installs(apps)
        .groupBy(*by, "category")
        .agg(
            *_install_aggregates(),
            exact_total("rating").alias("rating_sum"),
            F.count("rating").alias("ratings"),
        )
    )
    return _with_catalogue_totals(totals, by).select(
        *by,
        "category",
        rounded_mean("rating_sum", "ratings", 3).alias("category_avg_rating"),
        F.col("total_installs").try_cast("bigint").alias("category_total_installs"),
        F.col("apps").alias("category_app_count"),
        rounded_ratio(_INDEX_NUMERATOR, _INDEX_DENOMINATOR, 4, half_even=True).alias(
            "install_index"
        ),
    )


def compute_pricing_profile(apps: DataFrame) -> DataFrame:
    """Compute install, price and rating metrics per category, split by free and paid apps."""
    rating_weight = F.when(F.col("rating").isNotNull(), F.col("reviews").cast("double"))
    totals = (
        _drop_null_installs(apps)
        .groupBy("category", "is_free")
        .agg(
            *_install_aggregates(),
            F.avg("price").alias("avg_price"),
            F.avg("rating").alias("avg_rating"),
            (F.sum(F.col("rating") * rating_weight) / F.sum(rating_weight)).alias(
                "weighted_rating"
            ),
        )
    )
    return _with_catalogue_totals(totals).select(
        "category",
        "is_free",
        *_install_metrics(),
        "avg_price",
        "avg_rating",
        "weighted_rating",
    )


def compute_genre_index(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute install and rating metrics per genre.

    An app counts in full towards each of its genres, but only once towards the baseline.
    """
    rating = F.col("rating")
    genres = F.array_remove(
        F.transform(
            F.split(F.coalesce("genres", F.lit("")), ";"), lambda text: F.trim(text)
        ),
        "",
    )
    # Add a null genre to every app; that group becomes the grand total for the catalogue.
    genres_with_total = F.array_union(genres, F.array(F.lit(None).cast("string")))
    totals = materialize(
        deduplicate_by_installs(
            listings.select("id", "app", "installs", "rating", "genres")
        )
        .filter(F.col("installs") > 0)
        .withColumn("genre", F.explode(genres_with_total))
        .groupBy("genre")
        .agg(
            *_install_aggregates(),
            F.avg(F.when(rating.between(*settings.rating_range), rating)).alias(
                "avg_rating"
            ),
        )
    )
    catalogue_totals = global_aggregate(
        totals.filter(F.col("genre").isNull()), *_merge_aggregates()
    )
    genre_totals = totals.filter(F.col("genre").isNotNull()).withColumn(
        "catalogue", catalogue_totals
    )
    return genre_totals.select("genre", *_install_metrics(), "avg_rating")


def get_top_apps(apps: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most installed apps per category, with their individual and cumulative share of its installs."""
    apps = _drop_null_installs(apps).filter(F.col("category").isNotNull())
    totals = apps.groupBy("category").agg(
        whole_sum("installs").cast("double").alias("category_installs")
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("installs"), F.desc_nulls_last("reviews"), "app"
    )
    installs = F.col("installs").cast("double")
    # Spark also applies the rank filter before the shuffle, so each task shuffles at most ``limit`` rows per category.
    top_apps = apps.withColumn("rank_no", F.row_number().over(rank_window)).filter(
        F.col("rank_no") <= limit
    )
    return (
        top_apps.withColumn("installs_so_far", F.sum(installs).over(rank_window))
        .join(totals, "category")
        .select(
            "category",
            "rank_no",
            "app",
            "installs",
            (100 * installs / F.col("category_installs")).alias("share_pct"),
            (100 * F.col("installs_so_far") / F.col("category_installs")).alias(
                "cumulative_pct"
            ),
        )
    )


def find_name_variants(apps: DataFrame) -> DataFrame:
    """Find apps whose names differ only in case or whitespace. ``main_app`` is the most installed variant."""
    normalised = apps.select(
        "app", normalise_text(F.col("app")).alias("folded_name"), "installs"
    )
    normalised = materialize(normalised).filter(F.col("folded_name") != "")
    sort_key = F.struct(-F.coalesce("installs", F.lit(0)), "app")
    duplicate_names = (
        normalised.groupBy("folded_name")
        .agg(F.count("*").alias("variants"), F.min(sort_key)["app"].alias("main_app"))
        .filter(F.col("variants") > 1)
    )
    return normalised.join(broadcast_if_small(duplicate_names), "folded_name").select(
        "app", "folded_name", "variants", "main_app", "installs"
    )


def _drop_null_installs(apps: DataFrame) -> DataFrame:
    return apps.filter(F.col("installs").isNotNull())


def _install_aggregates() -> list[Column]:
    return [F.count("*").alias("apps"), whole_sum("installs").alias("total_installs")]


def _merge_aggregates() -> list[Column]:
    return [
        F.sum("apps").alias("apps"),
        F.sum("total_installs").alias("total_installs"),
    ]


def _with_catalogue_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the totals of the non-null categories, with the catalogue-wide totals in a ``catalogue`` struct."""
    categories = totals.filter(F.col("category").isNotNull())
    if by:
        return categories.join(
            totals.groupBy(*by).agg(F.struct(*_merge_aggregates()).alias("catalogue")),
            list(by),
        )
    return categories.withColumn(
        "catalogue", global_aggregate(totals, *_merge_aggregates())
    )


def _install_metrics() -> list[Column]:
    return [
        F.col("apps"),
        F.col("total_installs").try_cast("bigint").alias("total_installs"),
        F.expr(f"double({_INDEX_NUMERATOR}) / double({_INDEX_DENOMINATOR})").alias(
            "install_index"
        ),
    ]
