"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.functions.values import any_of

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression referenced in a lambda for every array element, and the optimizer may inline
    it there even from an earlier ``select``. Binding it to a lambda variable prevents this.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(empty_if_null(text))


def split_words(text: str) -> Column:
    """Split text into words; null gives an empty array. Splitting on literal spaces costs half as much as a regex."""
    non_null_text = empty_if_null(text)
    has_other_whitespace = any_of(
        non_null_text.contains(character) for character in "\t\v\f\r"
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(non_null_text, r"[\x09-\x0D]", " ")
    )
    return F.array_remove(
        F.split(
            normalized.otherwise(F.replace(non_null_text, F.lit("\n"), F.lit(" "))), " "
        ),
        "",
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def map_adjacent_pairs(
    items: Column | str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements."""
    n_pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, n_pairs), F.slice(items, 2, n_pairs), combine)


def text_hash() -> Column:
    """Hash ``text`` to form a composite key with ``doc_id`` that distinguishes rows with null or duplicate ids."""
    return F.xxhash64("text").alias("text_hash")
