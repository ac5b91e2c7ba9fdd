"""Sums, ratios and percentages. Monetary amounts stay decimal, so totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WHOLE_MONEY_TYPE = "decimal(18,0)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY)


def money_mean(amount: Column | str) -> Column:
    """Compute the mean as a double, since ``avg`` of a decimal amount is limited to six decimal places."""
    return ratio(F.sum(amount), F.count(amount))


def round_money(amount: Column | str) -> Column:
    """Round to whole currency units, with ties rounded away from zero."""
    return F.round(amount, 0).cast(WHOLE_MONEY_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded half up to one decimal place. Scaling before dividing preserves exact ties."""
    return F.round(ratio(_as_double(numerator) * 100, denominator), 1)


def whole_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an integer percentage, rounded half to even."""
    return F.rint(ratio(_as_double(numerator) * 100, denominator)).cast("bigint")


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
