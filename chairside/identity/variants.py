"""Merge pseudonyms that belong to spelling variants of the same client's name."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.identity.pseudonyms import CLIENT
from chairside.marts.retention import client_retention, is_overdue, overdue_regulars
from chairside.marts.visits import merge_partial_visits
from chairside.operators.components import connected_components
from chairside.operators.joins import Lookup
from chairside.session import checkpoint
from chairside.settings import DEFAULT_RULE, OutreachRule


def find_single_edit_links(names: DataFrame) -> DataFrame:
    """Return edges that connect ``name_key`` values if and only if a chain of single-character edits does.

    Blocking avoids pairwise comparison. Each name is keyed by itself and by every *stem* formed by deleting
    one character. Names that produce a stem by deleting the same position differ by one substitution, and
    a name equal to the stem is one deletion away from all others in the block. Linking each of them to a
    single hub keeps the edge count linear, and the alphabet size bounds the number of names per stem.
    """
    name, position, stem, letter = (
        F.col(column) for column in ("name_key", "position", "stem", "letter")
    )
    stems = names.select(
        name, F.explode(F.sequence(F.lit(0), F.length(name))).alias("position")
    ).select(
        F.concat(F.left(name, position), F.substr(name, position + 2)).alias("stem"),
        position,
        F.substr(name, position + 1, F.lit(1)).alias("letter"),
    )
    # Many stems share a prefix, so sorting by a hash first is faster.
    stem_key = ["stem_hash", "stem"]
    shared_stems = (
        stems.repartition(stem)
        .withColumn("stem_hash", F.xxhash64(stem))
        .withColumn("n_names", F.count("*").over(Window.partitionBy(*stem_key)))
        .filter("n_names > 1")
        .withColumn(
            "name_key",
            F.concat(F.left(stem, position), letter, F.substr(stem, position + 1)),
        )
    )
    hub = F.coalesce(
        F.min(F.when(letter == "", name)).over(Window.partitionBy(*stem_key)),
        F.min(name).over(Window.partitionBy(*stem_key, "position")),
    )
    return shared_stems.select(name, hub.alias("hub")).filter(name != F.col("hub"))


def find_clients_with_variants(identity_map: DataFrame) -> DataFrame:
    """Return ``client_id``, ``group_id`` and ``group_size`` for only the clients that have a spelling variant."""
    clients = _clients(identity_map)
    components = connected_components(
        find_single_edit_links(clients)
    ).withColumnRenamed("node", "name_key")
    members = checkpoint(clients.join(components, "name_key").drop("name_key"))
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        Lookup.computed(groups, "component")
        .join(members, "inner", spread_by=["client_id"])
        .drop("component")
    )


def name_variant_groups(identity_map: DataFrame) -> DataFrame:
    """Return every client with the ID (smallest pseudonym) and size of their spelling variant group."""
    return _fill_singleton_groups(
        _clients(identity_map)
        .select("client_id")
        .join(find_clients_with_variants(identity_map), "client_id", "left")
    )


def outreach_after_name_merge(
    visits: DataFrame,
    identity_map: DataFrame,
    as_of: date,
    rule: OutreachRule = DEFAULT_RULE,
) -> DataFrame:
    """Build the outreach list with variants merged, so clients who returned under another spelling are excluded.

    Merging visits instead of sale lines gives the same result without joining the largest table.
    ``merged_ids`` is the size of the client's group, and ``listed_before`` indicates whether any of its
    pseudonyms was on the list before merging.
    """
    group_lookup = Lookup.computed(
        find_clients_with_variants(identity_map), "client_id"
    )
    # A client has at most one visit per day, so there are no hot keys.
    visits_with_group = checkpoint(
        _fill_singleton_groups(group_lookup.join(visits, hot=[])).drop(
            "primary_category", "has_addon"
        )
    )
    merged_visits = merge_partial_visits(
        visits_with_group.withColumn("client_id", F.col("group_id"))
    )
    # Merging does not affect clients without variants, so compute pre-merge retention only for the others.
    pre_merge_retention = client_retention(
        visits_with_group.filter("group_size > 1"), as_of
    )
    pre_merge_status = (
        group_lookup.table.join(pre_merge_retention, "client_id")
        .groupBy(F.col("group_id").alias("client_id"))
        .agg(
            F.max("group_size").alias("merged_ids"),
            F.bool_or(is_overdue(rule)).alias("listed_before"),
        )
    )
    outreach = overdue_regulars(client_retention(merged_visits, as_of), rule)
    return outreach.join(pre_merge_status, "client_id", "left").fillna(
        {"merged_ids": 1, "listed_before": True}
    )


def _clients(identity_map: DataFrame) -> DataFrame:
    return identity_map.filter(F.col("entity") == CLIENT).select(
        F.col("pseudo_id").alias("client_id"), "name_key"
    )


def _fill_singleton_groups(df: DataFrame) -> DataFrame:
    """Assign each ungrouped client to its own group of size 1."""
    return df.withColumn("group_id", F.coalesce("group_id", "client_id")).fillna(
        {"group_size": 1}
    )
