"""Audits for false merges and false splits caused by keying clients by name. The output contains no names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.dates import days_between
from chairside.functions.measures import ratio
from chairside.identity.pseudonyms import CLIENT
from chairside.operators.reshape import union_by_name

DAYS_PER_YEAR = 365.25


def audit_name_collisions(
    visits: DataFrame, identity_map: DataFrame, customers: DataFrame, top: int = 10
) -> DataFrame:
    """Return the most frequent visitors (possible name collisions) with counts of mapped names and customer rows.

    Far more mapped names than customer rows suggests the opposite problem: spelling variants and walk-ins.
    """
    client_stats = visits.groupBy("client_id").agg(
        F.count("*").alias("visits"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
    )
    visits_per_year = ratio(
        F.col("visits") * DAYS_PER_YEAR, days_between("first_visit", "last_visit")
    )
    return (
        client_stats.orderBy(F.desc("visits"), "client_id")
        .limit(top)
        .withColumns(
            {
                "visits_per_year": F.round(visits_per_year, 1),
                "mapped_clients": _row_count(
                    identity_map.filter(F.col("entity") == CLIENT)
                ),
                "customer_rows": _row_count(customers),
            }
        )
    )


def identity_source_gaps(
    identity_map: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    cancellations: DataFrame,
) -> DataFrame:
    """Count the clients that appear in each combination of sources."""
    sources = {
        "in_map": identity_map.filter(F.col("entity") == CLIENT).withColumnRenamed(
            "pseudo_id", "client_id"
        ),
        "in_transactions": transactions,
        "in_customers": customers,
        "in_cancellations": cancellations,
    }
    occurrences = union_by_name(
        df.select("client_id", F.lit(flag).alias("source"))
        for flag, df in sources.items()
    )
    return (
        occurrences.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(*[F.bool_or(F.col("source") == flag).alias(flag) for flag in sources])
        .groupBy(*sources)
        .agg(F.count("*").alias("clients"))
    )


def find_heavy_hitter_clients(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find client IDs on more than ``min_share`` of sale lines, typically placeholders and name collisions.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A second
    pass counts only those candidates, so no task ever holds a counter per client.
    """
    client_ids = transactions.select("client_id").filter(F.col("client_id").isNotNull())
    sketch = client_ids.freqItems(["client_id"], min_share / 2)
    candidates = sketch.select(F.explode(sketch[0]).alias("candidate"))
    counts = (
        client_ids.join(
            F.broadcast(candidates), F.col("client_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("client_id"))
        .agg(F.count("*").alias("est_lines"))
    )
    # There is one row per candidate plus one for all other clients, so the counts sum to the total.
    summary = counts.agg(
        F.sum("est_lines").alias("all_lines"),
        F.collect_list(F.struct("*")).alias("counts"),
    )
    is_heavy_hitter = F.col("client_id").isNotNull() & (
        F.col("est_lines") > F.col("all_lines") * min_share
    )
    return (
        summary.select(F.inline("counts"), "all_lines")
        .filter(is_heavy_hitter)
        .drop("all_lines")
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
