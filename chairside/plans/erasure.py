"""Process erasure requests by writing a replacement store with no data about the requesting clients.

The remaining current rows of each table are copied to the target store, and all derived data is rebuilt. Old identity
maps, superseded steps and temporary files are not copied. The source is never modified, so an interrupted run can be
retried without data loss. Once the target is verified, the owner switches to it and deletes the source store.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.text import name_key, title_case
from chairside.identity.pseudonyms import CLIENT, read_identity_map
from chairside.operators.joins import Lookup
from chairside.operators.reshape import union_by_name
from chairside.plans.build import build_marts, build_star, compute_marts
from chairside.plans.merge_appointments import AppointmentStore
from chairside.plans.merge_sales import SalesStore
from chairside.plans.publish import (
    CALL_LIST_HEADINGS,
    with_outreach_names,
    write_call_list,
    write_dashboard,
)
from chairside.session import checkpoint, run_in_parallel
from chairside.settings import NON_EMPTY_BOUNDS
from chairside.sources.folders import (
    join_path,
    exists,
    list_names,
    qualify_path,
    read_marker,
    write_marker,
)
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.tables import (
    CsvOutput,
    has_table,
    read_csv,
    read_table,
    write_csv,
    write_table,
)
from chairside.sources.warehouse import Warehouse

CLIENT_TABLES = (
    "raw_customers",
    "raw_cancellations",
    "appointments",
    "appointment_updates",
    "outreach_contacts",
)
_OTHER_TABLES = ("raw_services", "stylist_schedule")
_ERASURE_MARKER = "_erasure"


def erase_clients(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    names: DataFrame | None,
    as_of: date,
) -> DataFrame:
    """Write and verify the replacement store, returning each table's row and client counts before and after.

    Args:
        source_dir: An output directory of the other jobs, or a flat directory of tables with their identity map.
        target_dir: A new directory, or one from a previous attempt at the same erasure request.
        names: A single column of client names to erase, normalized for case and whitespace; ``None`` erases
            everything. Unknown names and alternative spellings match nothing. The names are never persisted.
    """
    source = Warehouse(source_dir)
    target = Warehouse(target_dir)
    raw_dir, identity_dir = (
        (source.raw, source.identities)
        if exists(spark, source.raw)
        else (source_dir, source_dir)
    )
    identity_map = read_identity_map(spark, identity_dir)
    clients_to_erase = identity_map.filter(F.col("entity") == CLIENT)
    if names is not None:
        name_keys = names.select(
            name_key(F.col(names.columns[0])).alias("name_key")
        ).distinct()
        clients_to_erase = clients_to_erase.join(name_keys, "name_key", "left_semi")
    erased_ids = Lookup.computed(
        clients_to_erase.select(F.col("pseudo_id").alias("erased_id")), "erased_id"
    )
    _claim_output_dir(
        spark, source_dir, target_dir, erased_ids.table, everything=names is None
    )

    def drop_erased_rows(df: DataFrame) -> DataFrame:
        if names is None:
            return df.limit(0)
        return erased_ids.join(
            df.withColumn("erased_id", _client_id_column(df)), "left_anti", df.columns
        ).select(*df.columns)

    def copy_table(name: str, df: DataFrame) -> DataFrame:
        return write_table(drop_erased_rows(df), target.raw, name)

    existing_tables = [
        name
        for name in (*CLIENT_TABLES, *_OTHER_TABLES)
        if has_table(spark, raw_dir, name)
    ]
    before = {
        name: read_table(spark, raw_dir, name)
        for name in ("raw_transactions", *existing_tables)
    }
    after = run_in_parallel(
        spark, {name: partial(copy_table, name, df) for name, df in before.items()}
    )

    source_sales = SalesStore(spark, source_dir)
    target_sales = SalesStore(spark, target_dir)
    target_sales.identities.start_from(drop_erased_rows(identity_map))
    appointments = tuple(
        AppointmentStore(spark, directory).versions
        for directory in (source.raw, target.raw)
    )
    table_pairs = (
        (source_sales.lines, target_sales.lines),
        (source_sales.quarantine, target_sales.quarantine),
        appointments,
    )
    for source_table, target_table in table_pairs:
        if source_table.next_step():
            target_table.start_from(drop_erased_rows(source_table.read()))

    marts = build_marts(spark, target.raw, target.marts, as_of, NON_EMPTY_BOUNDS).marts
    if has_table(spark, source.marts, "dim_clients"):
        build_star(spark, target.raw, target.marts)
    named_outreach = with_outreach_names(
        marts.mart_outreach, target_sales.identities.read()
    )
    write_dashboard(marts, named_outreach, target.dashboard, as_of)
    _copy_filtered_call_lists(
        source,
        target,
        write_call_list(named_outreach, target.owner_only, as_of),
        None if names is None else clients_to_erase,
    )

    before |= {
        "identity_map": identity_map,
        **compute_marts(before["raw_transactions"], as_of)._asdict(),
    }
    after |= {"identity_map": target_sales.identities.read(), **marts._asdict()}
    return _verify_erasure_counts(
        {
            name: (before[name], after[name])
            for name in before
            if name not in _OTHER_TABLES
        },
        erased_ids,
    )


def _client_id_column(df: DataFrame) -> Column:
    """Return the client ID expression for any table; null for rows that do not refer to a client."""
    if set(TABLE_SCHEMAS["identity_map"]) <= set(df.columns):
        return F.when(F.col("entity") == CLIENT, F.col("pseudo_id"))
    return (
        F.col("client_id") if "client_id" in df.columns else F.lit(None).cast("string")
    )


def _claim_output_dir(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    erased_ids: DataFrame,
    everything: bool,
) -> None:
    """Reserve ``target_dir`` for this request. Fail if it has unrelated files, which might contain erased clients."""
    count, digest = erased_ids.agg(
        F.count("*"), F.bit_xor(F.xxhash64("erased_id"))
    ).first()
    fingerprint = f"{qualify_path(spark, source_dir)} without {'everything' if everything else count}, digest {digest}"
    marker_path = join_path(target_dir, _ERASURE_MARKER)
    if (
        set(list_names(spark, target_dir)) - {_ERASURE_MARKER}
        and read_marker(spark, marker_path) != fingerprint
    ):
        raise ValueError(f"{target_dir} is in use; an erasure needs a new folder")
    write_marker(spark, marker_path, fingerprint)


def _copy_filtered_call_lists(
    source: Warehouse,
    target: Warehouse,
    current_list: CsvOutput,
    clients_to_erase: DataFrame | None,
) -> None:
    """Copy the call lists for other dates, removing erased clients by name because the lists have no client IDs."""
    if clients_to_erase is None:
        return
    spark = clients_to_erase.sparkSession
    name_col = CALL_LIST_HEADINGS["client_name"]
    revenue_col = CALL_LIST_HEADINGS["lifetime_revenue"]
    erased_names = clients_to_erase.select(
        title_case(F.col("name_key")).alias(name_col)
    )
    for filename in list_names(spark, source.owner_only):
        if (
            filename.startswith("outreach_list_")
            and join_path(target.owner_only, filename) != current_list.path
        ):
            call_list = read_csv(
                spark, join_path(source.owner_only, filename), current_list.rows.schema
            )
            filtered = call_list.join(erased_names, name_col, "left_anti").orderBy(
                F.desc(revenue_col)
            )
            write_csv(filtered, target.owner_only, filename.removesuffix(".csv"))


def _verify_erasure_counts(
    tables: Mapping[str, tuple[DataFrame, DataFrame]], erased_ids: Lookup
) -> DataFrame:
    """Return counts for each source table and its replacement as read back, raising if any erased client remains."""
    spark = erased_ids.table.sparkSession
    tagged_dfs = [
        df.select(
            F.lit(name).alias("table_name"),
            _client_id_column(df).alias("erased_id"),
            F.lit(1).alias(count_col),
        )
        for name, versions in tables.items()
        for count_col, df in zip(("before", "after"), versions, strict=True)
    ]
    table_names = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    row_counts = F.count("before").alias("before"), F.count("after").alias("after")
    counts_by_client = (
        union_by_name([table_names, *tagged_dfs])
        .groupBy("table_name", "erased_id")
        .agg(*row_counts)
    )
    flagged = counts_by_client.join(
        erased_ids.table.withColumn("is_erased", F.lit(True)), "erased_id", "left"
    )
    is_erased = F.col("is_erased")
    is_retained = F.col("erased_id").isNotNull() & (F.col("after") > 0)
    counts = flagged.groupBy("table_name").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.count_if(is_erased).alias("clients_erased"),
        F.count_if(is_retained).alias("clients_left"),
        F.count_if(is_erased & is_retained).alias("overlooked"),
    )
    counts = checkpoint(counts)
    if failed_tables := [
        row.table_name for row in counts.filter("overlooked > 0").collect()
    ]:
        raise RuntimeError(f"erased clients remain in {', '.join(failed_tables)}")
    return counts.drop("overlooked")
