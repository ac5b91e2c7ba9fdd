"""Pseudonymize names and resolve pseudonyms back to names.

The identity map has one row per ``entity`` and ``name_key`` with its ``pseudo_id``. It is the only table
that contains names, so it is stored separately, where access to it can be restricted.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.text import title_case, zero_pad
from chairside.functions.values import typed_literal
from chairside.operators.joins import Lookup, find_hot_keys
from chairside.operators.ordering import with_rank
from chairside.sources.folders import join_path
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.stored import StoredTable
from chairside.sources.tables import read_table

CLIENT, STYLIST = "client", "stylist"
ENTITY_OF_COLUMN = {"client_id": CLIENT, "stylist_id": STYLIST}
MIN_DIGITS = 4


class IdentityConflictError(ValueError):
    """Raised when two identity maps assign one pseudonym to two names, or two pseudonyms to one name."""


def identity_store(spark: SparkSession, identity_dir: str) -> StoredTable:
    """Return the identity map's JSON Lines store. An interrupted write leaves the previous map readable."""
    return StoredTable(
        spark,
        join_path(identity_dir, "identity_map"),
        TABLE_SCHEMAS["identity_map"],
        file_format="json",
    )


def read_identity_map(spark: SparkSession, identity_dir: str) -> DataFrame:
    """Read the identity map from the job-managed store, falling back to a plain Parquet table."""
    store = identity_store(spark, identity_dir)
    return (
        store.read()
        if store.next_step()
        else read_table(spark, identity_dir, "identity_map")
    )


def assign_pseudonyms(
    occurrences: DataFrame, existing_map: DataFrame | None = None
) -> DataFrame:
    """Build identity map rows for the given names, numbered per entity in order of first occurrence.

    Args:
        occurrences: One row per cell that may contain a name: ``entity``, ``name_key`` and a sortable ``place``.
        existing_map: A map to extend. Its names are excluded, and numbering continues from its maximum per entity.
    """
    # Drop blank cells after grouping; a filter on the key would be pushed down and normalize each name twice.
    first_seen = (
        occurrences.groupBy("name_key", "entity")
        .agg(F.min("place").alias("place"), F.count("name_key").alias("n_named"))
        .filter("n_named > 0")
    )
    max_numbers = dict.fromkeys(ENTITY_OF_COLUMN.values(), 0)
    if existing_map is not None:
        first_seen = first_seen.join(existing_map, ["name_key", "entity"], "left_anti")
        max_numbers.update(_get_max_pseudonym_numbers(existing_map))
    number = (
        F.col("rank")
        + typed_literal(max_numbers, "map<string,decimal(37,0)>")[F.col("entity")]
    )
    pseudo_id = F.concat_ws("_", "entity", zero_pad(number, MIN_DIGITS))
    ranked = with_rank(first_seen, ["place"], "rank", within="entity")
    return ranked.select("entity", "name_key", pseudo_id.alias("pseudo_id"))


def merge_identities(store: StoredTable, incoming_map: DataFrame) -> None:
    """Append the incoming rows that are missing from the store. Raise before writing if the maps conflict."""
    if not store.next_step():
        store.start_from(incoming_map)
        return
    stored_map = store.read()
    new_rows = incoming_map.join(stored_map, stored_map.columns, "left_anti")
    if new_rows.isEmpty():
        return
    if any(
        not new_rows.join(stored_map, key, "left_semi").isEmpty()
        for key in (["pseudo_id"], ["entity", "name_key"])
    ):
        raise IdentityConflictError(
            f"{store.path} numbers people differently from the given map; use another folder"
        )
    store.apply(store.next_step(), new_rows)


def extend_stored_map(store: StoredTable, occurrences: DataFrame) -> DataFrame:
    """Append new names to the stored map and return the full map. Existing pseudonyms never change."""
    step = store.next_step()
    store.apply(step, assign_pseudonyms(occurrences, store.read() if step else None))
    return store.read()


class IdentityMap:
    """Translates between names and pseudonyms by joining to a stored or checkpointed identity map.

    The map grows with the number of clients, and a placeholder name can heavily skew the join key, so each
    join is broadcast only if the map is small enough, and is salted otherwise.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._lookup = cache(self._measure)

    def pseudonymize(self, df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Replace the name keys in ``client_id`` and ``stylist_id`` with pseudonyms, keeping rows with no name."""
        result = df
        for column in [column for column in df.columns if column in ENTITY_OF_COLUMN]:
            lookup = self._lookup(ENTITY_OF_COLUMN[column], "name_key")
            # Detect hot keys on the input; using the joined result would run the first join twice.
            hot_keys = [] if lookup.is_small else find_hot_keys(df, [column])
            joined = lookup.join(
                result.withColumnRenamed(column, "name_key"),
                spread_by=spread_by,
                hot=hot_keys,
            )
            result = joined.withColumnRenamed("pseudo_id", column).select(*df.columns)
        return result

    def with_name(
        self, df: DataFrame, entity: str, id_column: str, name_column: str
    ) -> DataFrame:
        """Add ``name_column`` with the title-cased name for ``id_column``, or null if the ID is unknown."""
        with_join_key = df.withColumn("pseudo_id", F.col(id_column))
        joined = self._lookup(entity, "pseudo_id").join(
            with_join_key, spread_by=df.columns
        )
        return joined.select(
            *df.columns, title_case(F.col("name_key")).alias(name_column)
        )

    def _measure(self, entity: str, join_key: str) -> Lookup:
        return Lookup(
            self.rows.filter(F.col("entity") == entity).select("name_key", "pseudo_id"),
            join_key,
        )


def _get_max_pseudonym_numbers(identity_map: DataFrame) -> dict[str, int]:
    """Return the highest numeric pseudonym suffix in use for clients and for stylists."""
    number = F.regexp_substr("pseudo_id", F.lit(r"(?<!\d)\d++\z")).try_cast(
        "decimal(37,0)"
    )
    max_per_entity = (
        identity_map.filter(F.col("entity").isin(CLIENT, STYLIST))
        .groupBy("entity")
        .agg(F.max(number))
    )
    return {
        entity: int(max_number or 0) for entity, max_number in max_per_entity.collect()
    }
