"""Exact decimal aggregation with half-up rounding.

Means and sums of money are reported rounded to cents, half up. Rounding a
floating-point mean is unreliable: half-cent ties are common and a double sum
may land just below or above the tie. Here every value is taken at its
shortest decimal form (Spark's double-to-decimal cast), sums are exact
decimals, and the final quotient is rounded with integer division, so
``avg(1.00, 1.01)`` is always ``1.01``. Values without such a form (NaN,
infinite, from 1e14 on) are added as doubles, so only NULLs are skipped.

All helpers are plain Spark expressions: they stay inside whole-stage code
generation and aggregate partially before the shuffle like any ``sum``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of a single measured value or stored total: ten places keep any
# cent or sub-cent input exact, 14 integer digits cover totals of a hundred
# trillion. Sums widen to decimal(34, 10), which still leaves room to round.
VALUE_DECIMAL = "decimal(24,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(col: Column | str) -> Column:
    """The value at its shortest decimal form; NULL for NULL, NaN, infinity and from 1e14 on."""
    return _col(col).try_cast(VALUE_DECIMAL)


def round_half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places`` decimals, as a double.

    ``num`` must be exact (an integer or decimal column) and ``den`` a positive
    integer count. The quotient is computed by integer division of
    ``2 * |num| * 10^places + den`` by ``2 * den``, which is exact at any size;
    NULL when ``num`` is NULL or ``den`` is zero or NULL.
    """
    factor = 2 * 10**places
    factor_lit = F.lit(factor).cast(f"decimal({len(str(factor))},0)")
    den_long = den.cast("bigint")
    magnitude = F.call_function(
        "div", F.abs(num) * factor_lit + den_long, den_long * F.lit(2)
    )
    value = F.signum(num) * magnitude.cast("double") / F.lit(float(10**places))
    return F.when(den_long > 0, value)


def exact_sum(col: Column | str) -> Column:
    """Aggregate: exact decimal sum of the values that have an exact form."""
    return F.sum(exact_decimal(col))


def far_sum(col: Column | str) -> Column:
    """Aggregate: double sum of the values that ``exact_sum`` leaves out (NaN, infinite, from 1e14 on).

    NULL when there are none, which is how the finishing functions know that
    the exact sum is the whole sum.
    """
    value = _col(col)
    return F.sum(F.when(exact_decimal(value).isNull(), value.cast("double")))


def whole_sum(exact: Column, far: Column) -> Column:
    """The sum of all values as a double, from ``exact_sum`` and ``far_sum``."""
    exact = exact.cast("double")
    return F.when(far.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + far)


def round_sum(exact: Column, far: Column, places: int = 2) -> Column:
    """The sum of all values, rounded half up to ``places``, as a double."""
    return F.when(far.isNull(), F.round(exact, places).cast("double")).otherwise(
        F.round(whole_sum(exact, far), places)
    )


def round_mean(exact: Column, far: Column, count: Column, places: int = 2) -> Column:
    """The mean of all ``count`` values, rounded half up to ``places``, as a double."""
    return F.when(far.isNull(), round_half_up_ratio(exact, count, places)).otherwise(
        F.round(F.try_divide(whole_sum(exact, far), count.cast("double")), places)
    )


def partial_sums(col: str, name: str) -> list[Column]:
    """Aggregates ``{name}_sum``, ``{name}_far`` and ``{name}_n``, which combine by addition."""
    return [exact_sum(col).alias(f"{name}_sum"), far_sum(col).alias(f"{name}_far"), F.count(col).alias(f"{name}_n")]


def finish_sum(name: str, places: int = 2) -> Column:
    """Rounded sum from the columns of ``partial_sums``."""
    return round_sum(F.col(f"{name}_sum"), F.col(f"{name}_far"), places)


def finish_mean(name: str, places: int = 2) -> Column:
    """Rounded mean from the columns of ``partial_sums``."""
    return round_mean(F.col(f"{name}_sum"), F.col(f"{name}_far"), F.col(f"{name}_n"), places)


def exact_total(col: Column | str, places: int = 2) -> Column:
    """Aggregate: sum of the values rounded half up to ``places``; NULLs are skipped."""
    return round_sum(exact_sum(col), far_sum(col), places)


def exact_mean(col: Column | str, places: int = 2) -> Column:
    """Aggregate: mean of the values at their decimal forms, rounded half up to ``places``.

    NULLs are skipped and a mean over no values is NULL.
    """
    return round_mean(exact_sum(col), far_sum(col), F.count(_col(col)), places)
