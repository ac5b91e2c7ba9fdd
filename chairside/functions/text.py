"""String helpers for whitespace handling, name normalization and label formatting."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.functions.values import any_of

# The code points that have the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Normalized values that represent a missing name in an export.
NULL_NAME_VALUES = ("", "nan", "none")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def without(text: Column, characters: str) -> Column:
    """Remove all occurrences of each of ``characters`` from the text."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text contains any of the lowercase keywords, ignoring case. Null for null text."""
    lowercase_text = F.lower(text)
    return any_of(lowercase_text.contains(keyword) for keyword in keywords)


def is_filled(text: Column) -> Column:
    """Return whether the text is neither null nor blank. The result is never null."""
    return F.coalesce(trim_whitespace(text) != "", F.lit(False))


def name_key(name: Column) -> Column:
    """Normalize a name for matching: lowercase, trim and collapse whitespace. Missing names become null."""
    key = F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))
    for null_value in NULL_NAME_VALUES:
        key = F.nullif(key, F.lit(null_value))
    return key


def title_case(name: Column) -> Column:
    """Title-case a name, treating every non-letter, including hyphens and apostrophes, as a word boundary."""
    parts = F.regexp_extract_all(name, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = F.transform(
        parts,
        lambda x: F.concat(F.upper(x.substr(1, 1)), F.lower(F.substr(x, F.lit(2)))),
    )
    return F.array_join(capitalized, "")


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad an integer to at least ``width`` digits. Unlike plain ``lpad``, this never truncates."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def letter_label(number: Column) -> Column:
    """Convert a number to a spreadsheet-style column label: 1 is A, 26 is Z and 27 is AA."""
    width = F.length(F.conv((number * 25 + 1).cast("string"), 10, 26)) - 1
    min_for_width = F.conv(F.repeat(F.lit("1"), width), 26, 10).cast("bigint")
    digits = F.lpad(F.conv((number - min_for_width).cast("string"), 10, 26), width, "0")
    return F.translate(
        digits, (string.digits + string.ascii_uppercase)[:26], string.ascii_uppercase
    )
