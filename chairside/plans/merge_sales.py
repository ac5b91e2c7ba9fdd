"""Merge new exports into the stored sale lines without double-counting amended or overlapping exports.

The merge key is the ticket: its lines in the latest export containing it replace all of its stored lines. Only
exported tickets are written, and the merge is idempotent, so an interrupted run can safely be retried.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.identity.pseudonyms import (
    IdentityMap,
    merge_identities,
    extend_stored_map,
    identity_store,
)
from chairside.ingest.conform import Exports
from chairside.ingest.layouts import TRANSACTIONS
from chairside.ingest.records import extract_name_occurrences, raw_table
from chairside.operators.joins import Lookup
from chairside.session import checkpoint
from chairside.sources.folders import join_path
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.stored import StoredTable
from chairside.sources.tables import get_sale_line_store
from chairside.sources.warehouse import Warehouse


def get_latest_ticket_lines(lines: DataFrame) -> DataFrame:
    """Return each ticket's lines from its latest export, which is the file whose name sorts last."""
    ticket_lines = lines.filter(F.col("transaction_id").isNotNull())
    file_aggs = F.min("file_name").alias("first_file"), F.max("file_name").alias(
        "latest_file"
    )
    duplicate_tickets = (
        ticket_lines.groupBy("transaction_id")
        .agg(*file_aggs)
        .filter("first_file < latest_file")
        .drop("first_file")
    )
    joined = Lookup.computed(duplicate_tickets, "transaction_id").sparse_join(
        ticket_lines, spread_by=["file_name", "row_no"]
    )
    return joined.filter(
        F.col("file_name") == F.coalesce("latest_file", "file_name")
    ).select(*lines.columns)


class SalesStore:
    """Incrementally merged sale lines, identity map and quarantined lines in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        warehouse = Warehouse(output_dir)
        quarantine_key_schema = {"file_name": "string", "row_no": "bigint"}
        self.identities = identity_store(spark, warehouse.identities)
        self.lines = get_sale_line_store(spark, warehouse.raw)
        path = join_path(warehouse.operations, "lines_without_ticket")
        self.quarantine = StoredTable(
            spark,
            path,
            {**quarantine_key_schema, **TABLE_SCHEMAS["raw_transactions"]},
            tuple(quarantine_key_schema),
        )

    def start_from(self, transactions: DataFrame, identity_map: DataFrame) -> None:
        """Bootstrap the store from earlier loads, unless already initialized. Reject a conflicting identity map."""
        merge_identities(self.identities, identity_map)
        self.lines.start_from(transactions)

    def merge(self, exports: Exports, load_date: date) -> IdentityMap:
        """Upsert the exported tickets and return the extended identity map. Quarantine lines without a ticket ID."""
        identities = IdentityMap(
            extend_stored_map(self.identities, extract_name_occurrences(exports))
        )
        typed_lines = raw_table(exports, TRANSACTIONS, identities)
        new_lines = checkpoint(typed_lines.withColumn("load_date", F.lit(load_date)))
        self.quarantine.apply(
            self.quarantine.next_step(),
            new_lines.filter(F.col("transaction_id").isNull()),
        )
        self.lines.apply(self.lines.next_step(), get_latest_ticket_lines(new_lines))
        return identities
