"""Identity maintenance and audit queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.identity import audit, namesakes, variants
from chairside.identity.pseudonyms import (
    merge_identities,
    extend_stored_map,
    identity_store,
    read_identity_map,
)
from chairside.ingest.queries import read_pending_exports
from chairside.ingest.records import extract_name_occurrences
from chairside.marts.visits import load_visit_details
from chairside.settings import AS_OF
from chairside.sources.tables import read_table
from chairside.sources.warehouse import Warehouse


def extend_identity_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    identity_dir: str | None = None,
) -> DataFrame:
    """Add names from new exports to the identity map, preserving existing pseudonyms, then store and return it."""
    existing_map = read_identity_map(spark, identity_dir or data_dir)
    store = identity_store(spark, Warehouse.at(spark, output_dir).identities)
    merge_identities(store, existing_map)
    extended_map = extend_stored_map(
        store, extract_name_occurrences(read_pending_exports(spark, data_dir))
    )
    existing_ids = existing_map.select("pseudo_id", F.lit(False).alias("is_new"))
    return (
        extended_map.join(existing_ids, "pseudo_id", "left")
        .select(*existing_map.columns, "is_new")
        .fillna({"is_new": True})
    )


def audit_name_collisions(
    spark: SparkSession, data_dir: str, identity_dir: str | None = None
) -> DataFrame:
    """Return the ten most frequent visitors (possible name collisions) with name and customer counts."""
    identity_map = read_identity_map(spark, identity_dir or data_dir)
    customers = read_table(spark, data_dir, "raw_customers")
    return audit.audit_name_collisions(
        load_visit_details(spark, data_dir), identity_map, customers
    )


def identity_source_gaps(
    spark: SparkSession, data_dir: str, identity_dir: str | None = None
) -> DataFrame:
    """Count clients by the sources they appear in; gaps suggest spelling variants and walk-ins."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("raw_transactions", "raw_customers", "raw_cancellations")
    ]
    return audit.identity_source_gaps(
        read_identity_map(spark, identity_dir or data_dir), *tables
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client IDs with a disproportionate share of sale lines, typically placeholders and name collisions."""
    return audit.find_heavy_hitter_clients(
        read_table(spark, data_dir, "raw_transactions")
    )


def name_variant_groups(
    spark: SparkSession, data_dir: str, identity_dir: str | None = None
) -> DataFrame:
    """Group client pseudonyms whose names are transitively connected by single-character edits."""
    return variants.name_variant_groups(
        read_identity_map(spark, identity_dir or data_dir)
    )


def outreach_after_name_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    identity_dir: str | None = None,
) -> DataFrame:
    """Build the outreach list with spelling variants merged into one client."""
    identity_map = read_identity_map(spark, identity_dir or data_dir)
    return variants.outreach_after_name_merge(
        load_visit_details(spark, data_dir), identity_map, as_of
    )


def split_merged_namesakes(
    spark: SparkSession, data_dir: str, identity_dir: str | None = None
) -> DataFrame:
    """Assign each visit to one of the people listed under its pseudonym in the customer file."""
    placeholder_ids = namesakes.get_placeholder_ids(
        read_identity_map(spark, identity_dir or data_dir)
    )
    customers = read_table(spark, data_dir, "raw_customers")
    return namesakes.split_namesakes(
        load_visit_details(spark, data_dir), customers, placeholder_ids
    )
