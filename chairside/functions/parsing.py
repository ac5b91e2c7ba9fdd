"""Parse report cell strings into typed values. Invalid input returns null instead of raising an error.

Each parser validates the whole cell against a regex before casting, because Spark's casts are more permissive
than the export formats: they accept a bare year as a timestamp and non-ASCII digits as a number, for example.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.functions.measures import MONEY
from chairside.functions.text import without

_INTEGER_PATTERN = r"([+-]?\d+)"
_UNSIGNED_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_AMOUNT_PATTERN = rf"([+-]?{_UNSIGNED_DECIMAL_PATTERN}|\({_UNSIGNED_DECIMAL_PATTERN}\))"
_ISO_TIMESTAMP_PATTERN = r"((?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:[0-5]\d)?)"
_US_TIMESTAMP_PATTERN = (
    r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})(?:( (?:0?[1-9]|1[0-2]):[0-5]\d) [AaPp][Mm])?"
)


def parse_count(cell: Column) -> Column:
    """Parse an optionally signed integer as a bigint."""
    return _extract_full_match(cell, _INTEGER_PATTERN).try_cast("bigint")


def parse_money(cell: Column) -> Column:
    """Parse ``$1,234.56``, ``($12.00)``, ``-$12.00`` or ``45.5``, rounding to cents (half away from zero)."""
    amount = F.replace(
        without(_extract_full_match(without(cell, "$,"), _AMOUNT_PATTERN), ")"),
        F.lit("("),
        F.lit("-"),
    )
    as_decimal = amount.try_cast(MONEY)
    magnitude = F.abs(amount.try_cast("double"))
    # The decimal cast would expand any exponent, so use a double to catch near-zero and oversized values first.
    from_scientific = F.when(magnitude < 1e-3, F.lit(0).cast(MONEY)).when(
        magnitude < 1e17, as_decimal
    )
    return F.when(cell.contains("e") | cell.contains("E"), from_scientific).otherwise(
        as_decimal
    )


def parse_timestamp(cell: Column) -> Column:
    """``3/5/2024 2:07 PM``, ``3/5/2024``, ``2024-03-05 14:07:00`` or ``2024-03-05``, without a time zone."""
    us_pattern = _anchor_pattern(_US_TIMESTAMP_PATTERN)
    timestamp_12h = F.regexp_replace(cell, us_pattern, "$3-$1-$2$4").try_cast(
        "timestamp_ntz"
    )
    am_pm_offset = (cell.contains("P") | cell.contains("p")).cast(
        "int"
    ) - cell.contains(" 12:").cast("int")
    iso = _extract_full_match(cell, _ISO_TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
    return F.coalesce(
        iso,
        F.when(
            cell.rlike(us_pattern),
            timestamp_12h + am_pm_offset * F.expr("INTERVAL 12 HOURS"),
        ),
    )


def _anchor_pattern(pattern: str) -> str:
    """Anchor the pattern to the whole string, allowing leading and trailing Unicode whitespace."""
    return rf"\A(?U:\s*+){pattern}(?U:\s*+)\z"


def _extract_full_match(cell: Column, pattern: str) -> Column:
    """Return the first capture group if the pattern matches the whole cell, otherwise null."""
    return F.nullif(F.regexp_extract(cell, _anchor_pattern(pattern), 1), F.lit(""))
