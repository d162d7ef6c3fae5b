"""Exact sums, means and ratios based on the decimal string representation of doubles.

Floating-point addition is order-dependent, so 0.7 + 0.6 + 0.7 mm of rain may or may not exceed a 2.0 mm threshold
depending on how the rows were partitioned. Spark's decimal type is slow to sum and limited to 38 digits. This module
instead uses a fixed-point accumulator, called a *total*: a struct with one integer per group of eight decimal digits,
from 10**19 down to 10**-28. Each group is summed separately and exactly. Any residual outside that range is summed as
a double in ``rest``. Typical readings fit in one group (the fast path); only other values need string formatting.

Comparisons and rounding are resolved using the integer groups. Operands are column names or SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each group is named after its base-10 exponent: e_4 holds units of 10**-4.
_DIGIT_GROUPS = ("e12", "e4", "e_4", "e_12", "e_20", "e_28")
_TOTAL_FIELDS = (*_DIGIT_GROUPS, "rest")
_FAST_PATH_GROUP_INDEX = _DIGIT_GROUPS.index("e_4")
_WIDE_DECIMAL = "decimal(38, 0)"
# The rounding midpoint nearest to ``scaled`` (bound in _round_sql), doubled to make it an integer.
_DOUBLED_MIDPOINT_SQL = f"CAST(2 * floor(scaled) + 1 AS {_WIDE_DECIMAL})"

TOTAL_TYPE = (
    f"struct<{','.join(f'{name}:bigint' for name in _DIGIT_GROUPS)},rest:double>"
)
# A total can overflow beyond 10**11 high-precision terms. Cast totals to this type before summing more than that.
WIDE_TOTAL_TYPE = TOTAL_TYPE.replace("bigint", _WIDE_DECIMAL)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def to_total(value: str) -> Column:
    """Convert a double to a total struct."""
    return F.expr(_total_struct_sql(_split_digits_sql(value)))


def exact_total(value: str) -> Column:
    """Aggregate the non-null values into a total struct."""
    return F.expr(_sum_parts_sql(_split_digits_sql(value)))


def add_totals(total: str, over: str | None = None) -> Column:
    """Sum total structs. Pass a SQL window specification as ``over`` to use this as a window function."""
    return F.expr(_sum_parts_sql([f"{total}.{name}" for name in _TOTAL_FIELDS], over))


def weighted_total(*terms: tuple[str, str]) -> Column:
    """Return the weighted sum of ``(total, weight)`` pairs, where the weights are small integers."""
    return F.expr(
        _total_struct_sql(
            [
                " + ".join(f"{total}.{name} * ({weight})" for total, weight in terms)
                for name in _TOTAL_FIELDS
            ]
        )
    )


def as_double(total: str) -> Column:
    """Convert a total to a double. The result is null for an empty total and 0 only if the total is exactly 0."""
    return F.expr(
        f"if({_is_fast_path_sql(total)}, {total}.e_4 / 1e4, {_to_double_sql(total)})"
    )


def exact_sum(value: str, over: str | None = None) -> Column:
    """Return the decimal sum of the non-null values as a double, or null if there are none."""
    return F.expr(_to_double_sql(_sum_parts_sql(_split_digits_sql(value), over)))


def exact_mean(value: str) -> Column:
    """Return the unrounded mean of the non-null values, independent of row order."""
    return F.try_divide(exact_sum(value), F.count(F.expr(value)))


def exceeds(total: str, threshold: float) -> Column:
    """Check whether a total is strictly greater than ``threshold``, using an exact comparison."""
    fraction = Fraction(str(threshold))
    comparison = _sign_sql(
        (total, str(fraction.denominator)),
        less_ten_thousandths=str(fraction.numerator * 10**4),
    )
    return F.expr(
        f"if({_is_fast_path_sql(total)}, {total}.e_4 > {math.floor(fraction * 10**4)}, {comparison} > 0)"
    )


def rounded_mean(
    total: str, count: str, scale: int, *, half_even: bool = False
) -> Column:
    """Round ``total / count`` to ``scale`` decimal places (at most 4). Ties go away from zero unless ``half_even``."""
    # Both operands of this division are exact, so a true tie has a fractional part of exactly 0.5.
    fast_path = (
        f"{'rint' if half_even else 'round'}({total}.e_4 / (({count}) * 1e{4 - scale}))"
    )
    comparison = _sign_sql(
        (total, "2"),
        less_ten_thousandths=f"{_DOUBLED_MIDPOINT_SQL} * ({count}) * {10 ** (4 - scale)}",
    )
    slow_path = _round_sql(
        f"try_divide({_to_double_sql(total)}, {count})", comparison, scale, half_even
    )
    return F.expr(
        f"if({_is_fast_path_sql(total)}, {_unscale_sql(fast_path, scale)}, {slow_path})"
    )


class MeanRatio:
    """The ratio of a mean to a non-zero baseline mean, each defined by a total and a count."""

    def __init__(
        self, total: str, count: str, base_total: str, base_count: str
    ) -> None:
        self._total = total
        self._count = count
        self._base_total = base_total
        self._base_count = base_count
        self._direction = f"sign({_to_double_sql(base_total)})"
        self._estimate = f"try_divide({_to_double_sql(total)}, {_to_double_sql(base_total)}) * {base_count} / {count}"

    def side_of(self, multiplier: float) -> Column:
        """Return 1, 0 or -1 if the mean is above, equal to or below ``multiplier`` times the baseline."""
        fraction = Fraction(str(multiplier))
        return F.expr(self._side(str(fraction.numerator), str(fraction.denominator)))

    def deviation_pct(self, scale: int) -> Column:
        """Return the percentage deviation from the baseline, rounding ties away from zero."""
        denominator = 200 * 10**scale
        comparison = f"{self._direction} * {self._side(f'{_DOUBLED_MIDPOINT_SQL} + {denominator}', str(denominator))}"
        return F.expr(
            _round_sql(
                f"100 * ({self._estimate} - 1)", comparison, scale, half_even=False
            )
        )

    def _side(self, numerator: str, denominator: str) -> str:
        mean_term = (
            self._total,
            f"CAST({denominator} AS {_WIDE_DECIMAL}) * {self._base_count}",
        )
        return _sign_sql(
            mean_term,
            (
                self._base_total,
                f"-CAST({numerator} AS {_WIDE_DECIMAL}) * {self._count}",
            ),
        )


def whole_sum(count: str) -> Column:
    """Sum integers as 38-digit decimals to avoid bigint overflow."""
    return F.expr(f"sum(CAST({count} AS {_WIDE_DECIMAL}))")


def rounded_ratio(
    numerator: str, denominator: str, scale: int, *, half_even: bool = False
) -> Column:
    """Divide two integers of up to 38 digits, rounding only once. The denominator must be non-zero."""
    dividend = f"(abs({numerator}) * {10**scale})"
    divisor = f"abs({denominator})"
    quotient = f"({dividend} div {divisor})"
    # Adding 1 to the doubled remainder makes an exact tie round up without affecting smaller remainders.
    tie_breaker = f"{quotient} % 2" if half_even else "1"
    magnitude = (
        f"({quotient} + int({dividend} % {divisor} * 2 + {tie_breaker} > {divisor}))"
    )
    return F.expr(
        _unscale_sql(f"sign({numerator}) * sign({denominator}) * {magnitude}", scale)
    )


def integer_sum(percent: Column) -> Column:
    """Format an already rounded percentage as a string such as ``-16.7%``, never in scientific notation."""
    return F.when(percent.isNotNull(), F.format_string("%.1f%%", percent))


def _split_digits_sql(value: str) -> list[str]:
    """Build SQL for a double's digit groups and residual. All expressions evaluate to null for null input."""
    value = f"({value})"
    is_fast_path = f"rint({value} * 1e4) / 1e4 = {value} AND abs({value}) < 1e4"
    formatted = f"format_string('%+050.28f', {value})"

    def build_case_sql(fast_path: str, slow_path: str, out_of_range: str) -> str:
        cases = f"WHEN {is_fast_path} THEN {fast_path} WHEN abs({value}) < 1e20 THEN {slow_path}"
        return f"CASE {cases} WHEN {value} IS NOT NULL THEN {out_of_range} END"

    def build_group_sql(group_index: int) -> str:
        digits = f"bigint(regexp_replace(replace({formatted}, '.'), '(.).{{{8 * group_index}}}(.{{8}}).*', '$1$2'))"
        return build_case_sql(
            (
                f"bigint(rint({value} * 1e4))"
                if group_index == _FAST_PATH_GROUP_INDEX
                else "0L"
            ),
            digits,
            "0L",
        )

    return [
        *map(build_group_sql, range(len(_DIGIT_GROUPS))),
        build_case_sql("0D", f"{value} - double({formatted})", value),
    ]


def _total_struct_sql(parts: Sequence[str]) -> str:
    return f"struct({', '.join(f'{part} AS {name}' for part, name in zip(parts, _TOTAL_FIELDS))})"


def _sum_parts_sql(parts: Sequence[str], over: str | None = None) -> str:
    return _total_struct_sql(
        [f"sum({part})" + (f" OVER ({over})" if over else "") for part in parts]
    )


def _is_fast_path_sql(total: str) -> str:
    """Build a predicate for the common case where doubles suffice: ``abs(e_4) < 10**15`` and all other fields are 0."""
    other_fields_zero = " AND ".join(
        f"{total}.{name} = 0" for name in _TOTAL_FIELDS if name != "e_4"
    )
    return f"{other_fields_zero} AND abs({total}.e_4) < {10**15}"


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``. Avoiding repeated expressions keeps plans small and fast to compile."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _digit_groups_sql(total: str) -> str:
    return f"array({', '.join(f'{total}.{name}' for name in _DIGIT_GROUPS)})"


def _to_double_sql(total: str) -> str:
    """Build SQL converting a total to a double, most significant group first so cancellation precedes rounding."""
    high_part = "((t.e12 * 1e8 + t.e4) * 1e8 + t.e_4) / 1e4"
    low_part = "((t.e_12 * 1e8 + t.e_20) * 1e8 + t.e_28) / 1e28"
    merge_lambda = "(high, low) -> try_add(try_multiply(high, 100000000), low)"
    digits = f"aggregate({_digit_groups_sql('t')}, CAST(0 AS {_WIDE_DECIMAL}), {merge_lambda})"
    from_digits = f"if({low_part} = 0D, NULL, double(concat(string({digits}), 'e-28')))"
    return _let_sql(
        "t", total, f"coalesce({from_digits}, {high_part} + {low_part}) + t.rest"
    )


def _sign_sql(*terms: tuple[str, str], less_ten_thousandths: str = "0") -> str:
    """Build SQL for the sign of an integer-weighted sum of totals. Evaluates to null if a product exceeds 38 digits."""
    # Clamp the accumulator: beyond this magnitude, less significant groups cannot change the sign.
    step = f"if(abs(high) > {9 * 10**29}, int(sign(high)) * {9 * 10**29}, high) * 100000000"
    step = f"{step} - if(place = {_FAST_PATH_GROUP_INDEX}, {less_ten_thousandths}, 0)"
    for total, weight in terms:
        step = f"try_add({step}, try_multiply(CAST({_digit_groups_sql(total)}[place] AS {_WIDE_DECIMAL}), {weight}))"
    weighted_sum = f"aggregate(sequence(0, {len(_DIGIT_GROUPS) - 1}), CAST(0 AS {_WIDE_DECIMAL}), (high, place) -> {step})"
    return f"sign({weighted_sum} / 1e28 + ({' + '.join(f'{total}.rest * ({weight})' for total, weight in terms)}))"


def _round_sql(estimate: str, comparison: str, scale: int, half_even: bool) -> str:
    """Build SQL to round ``estimate``. Near a midpoint, use ``comparison`` instead: 1 above, 0 equal, -1 below."""
    exact_rounding = (
        f"{'rint' if half_even else 'round'}(floor(scaled) + 5e-1 + {comparison} / 4)"
    )
    rounded_integer = f"coalesce(if(abs(scaled - rint(scaled)) > 45e-2, {exact_rounding}, NULL), rint(scaled))"
    # Skip rounding once the scaled value reaches 1e15, where a double has no reliable fractional digits.
    rounded = _let_sql(
        "scaled",
        f"estimate * 1e{scale}",
        f"if(abs(scaled) < 1e15, {_unscale_sql(rounded_integer, scale)}, estimate)",
    )
    return _let_sql("estimate", estimate, rounded)


def _unscale_sql(scaled_value: str, scale: int) -> str:
    """Build SQL that divides by ``10**scale``. Adding zero normalises -0.0 to 0.0."""
    return f"{scaled_value} / 1e{scale} + 0"
