"""Column expressions for identifying and categorizing services."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.functions.text import contains_any
from chairside.functions.values import typed_literal

# The booking system's transaction types for salon services.
SERVICE = "Services"
ADD_ON = "Service Add-on"

# The transaction type for refunds.
REFUND = "Refund"

CategoryRules = Mapping[str, Sequence[str]]

# Categories in descending priority, each with the lowercase keywords used to match items.
CATEGORY_RULES: CategoryRules = {
    "keratin": ("keratin",),
    "color": ("color", "highlight"),
    "cut": ("cut",),
    "consultation": ("consultation",),
}
OTHER_CATEGORY = "other"


def is_service(transaction_type: Column) -> Column:
    """Return whether a sale line is a service or an add-on. Matching is case- and whitespace-sensitive."""
    return transaction_type.isin(SERVICE, ADD_ON)


def category_rank(item: Column, rules: CategoryRules = CATEGORY_RULES) -> Column:
    """Return the 0-based index of the first rule that matches the item, or ``len(rules)`` if none matches."""
    matched_ranks = [
        F.when(contains_any(item, keywords), rank)
        for rank, keywords in enumerate(rules.values())
    ]
    return F.coalesce(*matched_ranks, F.lit(len(rules)))


def category_name(rank: Column, rules: CategoryRules = CATEGORY_RULES) -> Column:
    """Return the category name for a rank from :func:`category_rank`."""
    return F.get(typed_literal([*rules, OTHER_CATEGORY], "array<string>"), rank)
