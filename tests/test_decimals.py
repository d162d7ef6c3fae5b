"""Test decimal arithmetic on doubles against exact ``Fraction`` results."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df_from_tuples, values
from weathermart.functions.decimals import (
    as_double,
    exact_total,
    exceeds,
    finite_or_null,
    integer_sum,
    rounded_mean,
    rounded_ratio,
    to_total,
)


def round_exact(value: Fraction, places: int, half_even: bool) -> float:
    scaled = abs(value) * 10**places
    rounded = round(scaled) if half_even else math.floor(scaled + Fraction(1, 2))
    return math.copysign(rounded, value) / 10**places


@pytest.mark.parametrize("half_even", [True, False])
def test_sums_and_rounded_means_are_exact(spark, half_even):
    rng = random.Random(1)
    groups = defaultdict(list)
    for _ in range(6000):
        group = rng.randrange(2000)
        groups[group].append(
            Fraction(rng.randint(-2000, 2000) * 5, 10 ** [2, 3, 5, 11][group % 4])
        )
    rows = [(group, float(term)) for group, terms in groups.items() for term in terms]
    totals_df = (
        make_df_from_tuples(spark, rows, g="int", x="double")
        .repartition(5)
        .groupBy("g")
        .agg(exact_total("x").alias("total"), F.count("x").alias("n"))
    )

    mean = rounded_mean("total", "n", 2, half_even=half_even)
    assert values(
        totals_df.select("g", as_double("total").alias("total"), mean.alias("mean"))
    ) == [
        (group, float(sum(terms)), round_exact(sum(terms) / len(terms), 2, half_even))
        for group, terms in sorted(groups.items())
    ]


@pytest.mark.parametrize("half_even", [True, False])
def test_ratios_beyond_double_precision_are_rounded_once(spark, half_even):
    factor = 10**16
    pairs = [
        (n * 50 * factor + delta, 900 * factor)
        for n in range(-17, 18, 2)
        for delta in (-1, 0, 1)
    ]
    pairs += [
        (45 * factor + delta, divisor * factor)
        for delta in (-1, 0, 1)
        for divisor in (100, -100, 300)
    ]
    df = make_df_from_tuples(spark, pairs, a="bigint", b="bigint").selectExpr(
        "a::decimal(38, 0) a", "b::decimal(38, 0) b"
    )

    assert values(
        df.withColumn("ratio", rounded_ratio("a", "b", 1, half_even=half_even))
    ) == sorted((a, b, round_exact(Fraction(a, b), 1, half_even)) for a, b in pairs)


@pytest.mark.parametrize("half_even", [True, False])
def test_rounding_and_comparison_of_17_digit_doubles_match_fractions(spark, half_even):
    rng, groups = random.Random(2), []
    for i in range(3000):
        # The last term puts each sum within a few ULPs of the threshold or of a rounding tie in the mean.
        terms = [
            rng.uniform(-9, 9) * 10.0 ** rng.randint(-8, 8)
            for _ in range(rng.randrange(4))
        ]
        target = (
            2
            if i % 2
            else Fraction(2 * rng.randint(-999, 999) + 1, 200) * (len(terms) + 1)
        )
        last_term = float(target - sum(Fraction(repr(term)) for term in terms))
        groups.append([*terms, last_term + rng.randint(-1, 1) * math.ulp(last_term)])
    df = make_df_from_tuples(
        spark,
        [(g, term) for g, terms in enumerate(groups) for term in terms],
        g="int",
        x="double",
    )
    totals_df = (
        df.repartition(5)
        .groupBy("g")
        .agg(exact_total("x").alias("total"), F.count("x").alias("n"))
    )
    result_df = totals_df.select(
        "g", rounded_mean("total", "n", 2, half_even=half_even), exceeds("total", 2.0)
    )

    exact_sums = [sum(Fraction(repr(term)) for term in terms) for terms in groups]
    assert values(result_df.toDF("g", "mean", "above")) == [
        (g, round_exact(total / len(groups[g]), 2, half_even), total > 2)
        for g, total in enumerate(exact_sums)
    ]


def test_large_fill_value_loses_precision_without_failing(spark):
    total_df = make_df_from_tuples(spark, [(9.96921e36,), (0.1,)], x="double").agg(
        exact_total("x").alias("total")
    )
    assert values(total_df.select(rounded_mean("total", "2", 2).alias("mean"))) == [
        pytest.approx(4.984605e36)
    ]


def test_nan_and_infinities_are_null(spark):
    df = make_df_from_tuples(
        spark, [(math.nan,), (math.inf,), (-math.inf,), (-1e308,)], x="double"
    )
    assert values(df.select(finite_or_null(F.col("x")).alias("x"))) == [
        None,
        None,
        None,
        -1e308,
    ]


def test_percentages_have_no_exponent_and_no_negative_zero(spark):
    totals_df = make_df_from_tuples(
        spark, [(-0.04,), (-16.65,), (2e7,)], x="double"
    ).select(to_total("x").alias("x"))
    formatted_df = totals_df.select(
        integer_sum(rounded_mean("x", "1", 1)).alias("text")
    )
    assert values(formatted_df) == ["-16.7%", "0.0%", "20000000.0%"]
