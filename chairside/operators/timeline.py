"""As-of joins that match each probe row to the next or previous event with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.joins import Lookup
from chairside.operators.reshape import union_by_name
from chairside.session import checkpoint

_BLOCK = "_block"
_DAY = "_day"
_AT = "_at"
_EVENT = "_event"
_IS_PROBE = "_is_probe"
_BLOCK_DAYS = 16


def prefilter_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    lookahead_days: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a superset of the events up to ``lookahead_days`` calendar days after a probe with the same key.

    When probes are sparse, this removes most of the input to :func:`with_next_event`. The semi join uses a hash of
    the key and date bucket, so collisions only retain extra events. The result is deduplicated and checkpointed, with
    the key, event time and ``keep`` columns. Other columns, such as an ID, are only used to salt hot keys.
    """
    probe_day, event_day = (
        F.unix_date(F.to_date(time_col)) for time_col in (probe_time, event_time)
    )
    bucket_range = F.sequence(
        F.floor(probe_day / _BLOCK_DAYS),
        F.floor((probe_day + lookahead_days) / _BLOCK_DAYS),
    )
    buckets = probes.select(key, F.explode(bucket_range).alias(_BLOCK)).select(
        F.xxhash64(key, _BLOCK).alias(_BLOCK)
    )
    bucketed_events = events.withColumn(
        _BLOCK, F.xxhash64(key, F.floor(event_day / _BLOCK_DAYS))
    )
    candidates = Lookup.computed(buckets.distinct(), _BLOCK).join(
        bucketed_events, "left_semi", spread_by=events.columns
    )
    return checkpoint(candidates.select(key, event_time, *keep).distinct())


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    *,
    strictly_after: bool = False
) -> DataFrame:
    """Add ``event_time`` to ``probes``: the time of the next event with the same key, or null if there is none.

    To avoid a many-to-many join, both inputs are unioned and partitioned by key and calendar day, which
    distributes a hot key across up to one task per day. Each day also gets one row carrying the earliest
    event from any later day, computed from an aggregate with one row per key and day.

    Keys and times must not be null. Deduplicate the inputs first, so duplicates do not skew a day's partition.
    """
    return _with_nearest_event(
        probes,
        events,
        key,
        probe_time,
        event_time,
        forward=True,
        strictly=strictly_after,
    )


def with_previous_event(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Like :func:`with_next_event`, but add the time of the latest event at or before each probe."""
    return _with_nearest_event(
        probes, events, key, probe_time, event_time, forward=False, strictly=False
    )


def _with_nearest_event(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    forward: bool,
    strictly: bool,
) -> DataFrame:
    nearest_agg, sort_order = (F.min, F.desc) if forward else (F.max, F.asc)
    probe_rows = probes.withColumns({_AT: F.col(probe_time), _IS_PROBE: F.lit(True)})
    event_rows = events.select(key, F.col(event_time).alias(_EVENT))
    event_cols = {_AT: F.col(_EVENT), _IS_PROBE: F.lit(False)}
    timeline = union_by_name(
        [probe_rows, event_rows.withColumns(event_cols)]
    ).withColumn(_DAY, F.to_date(_AT))

    cross_day_window = (
        Window.partitionBy(key)
        .orderBy(sort_order(_DAY))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_events = (
        timeline.groupBy(key, _DAY)
        .agg(
            nearest_agg(_EVENT).alias("nearest_event"),
            F.bool_or(_IS_PROBE).alias("is_probed"),
        )
        .withColumn(_EVENT, nearest_agg("nearest_event").over(cross_day_window))
        .filter(F.col("is_probed") & F.col(_EVENT).isNotNull())
        .select(key, _DAY, _EVENT)
    )

    # A probe's frame holds the events sorted before it; the tiebreaker decides whether equal timestamps are included.
    tiebreaker = F.desc(_IS_PROBE) if strictly else F.asc(_IS_PROBE)
    day_window = Window.partitionBy(_DAY, key).orderBy(sort_order(_AT), tiebreaker)
    return (
        union_by_name([timeline, boundary_events.withColumns(event_cols)])
        .withColumn(
            event_time,
            nearest_agg(_EVENT).over(
                day_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .filter(_IS_PROBE)
        .select(*probes.columns, event_time)
    )
