"""Disambiguate the visits of namesakes: different people who share a name, and therefore a pseudonym.

The booking system keeps one customer record per person, with their signup and last visit dates. Multiple
distinct records for a pseudonym indicate namesakes, and their date ranges determine who could have made a visit.

Records and visits are combined into one timeline per client, with at most one row per day, and evaluated with
running aggregates. Visits are never joined to individual records, so a placeholder with a record in every
branch cannot cause a join explosion.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chairside.functions.measures import zero_if_null
from chairside.identity.pseudonyms import CLIENT
from chairside.marts.visits import VISIT_KEY
from chairside.operators.reshape import union_by_name

# Sentinels for missing dates, which leave a person's date range open-ended on that side.
_LONG_AGO = date(1900, 1, 1)
_FAR_AHEAD = date(9999, 12, 31)

# Normalized names that the front desk enters for anonymous clients.
PLACEHOLDER_NAMES = ("walk in", "walk-in", "walkin")


def get_placeholder_ids(
    identity_map: DataFrame, names: Sequence[str] = PLACEHOLDER_NAMES
) -> list[str]:
    """Return the pseudonyms of placeholder clients, at most one for each of ``names``."""
    placeholders = identity_map.filter(
        (F.col("entity") == CLIENT) & F.col("name_key").isin(*names)
    )
    return [row.pseudo_id for row in placeholders.collect()]


def get_distinct_people(customers: DataFrame) -> DataFrame:
    """Deduplicate customers to one row per person, with ``since``, ``until``, ``person_no`` and ``namesakes``.

    Within a pseudonym, records with the same signup time are exports of one person from different months, and
    records with the same last visit date cannot be distinguished by any visit. Both cases count as one person.
    """
    valid = customers.filter(
        F.col("client_id").isNotNull()
        & F.coalesce("customer_since", "last_visit").isNotNull()
    )
    deduplicated = valid.groupBy(
        "client_id", F.coalesce("customer_since", "last_visit")
    ).agg(
        F.to_date(F.min("customer_since")).alias("since"),
        F.to_date(F.max("last_visit")).alias("until"),
    )
    people = deduplicated.groupBy(
        "client_id", F.coalesce("until", F.lit(_FAR_AHEAD)).alias("until")
    ).agg(F.coalesce(F.min("since"), F.lit(_LONG_AGO)).alias("since"))
    client_window = Window.partitionBy("client_id")
    return people.withColumn("since", F.least("since", "until")).withColumns(
        {
            "person_no": F.row_number().over(client_window.orderBy("since", "until")),
            "namesakes": F.count("*").over(client_window),
        }
    )


def split_namesakes(
    visits: DataFrame, customers: DataFrame, placeholder_ids: Sequence[str] = ()
) -> DataFrame:
    """Assign each visit a ``person_id``, with the number of ``namesakes`` on file and the ``evidence`` used.

    ``person_id`` is the pseudonym itself if it identifies one person (``single``), if it represents anonymous
    clients (``placeholder``), or if no record covers the visit date (``unmatched``). Otherwise it has a suffix,
    as in ``client_0042#2``, chosen by the first matching rule:

    - ``last_visit``: the visit date is that person's recorded last visit.
    - ``dates``: only that person was active on the visit date.
    - ``stylist``: several were active, and that person's last visit was with the same stylist.
    - ``ambiguous``: the active person who signed up first, preferring one whose last visit is in the sales data.
    """
    is_placeholder = F.col("client_id").isin(list(placeholder_ids))
    people = get_distinct_people(customers.filter(~is_placeholder)).filter(
        F.col("namesakes") > 1
    )
    timeline = _build_timeline(visits, people)

    visit_date = F.col("visit_date")
    exiting_person = F.col("leaver")
    observed_exit = F.when(F.col("is_visit"), exiting_person)
    lookahead_window = _current_and_later_window("client_id")
    later_signups = F.sum("joiners").over(lookahead_window) - F.col("joiners")
    candidates = timeline.withColumns(
        {
            "namesakes": F.greatest(
                F.count(exiting_person).over(Window.partitionBy("client_id")), F.lit(1)
            ),
            "present": F.count(exiting_person).over(lookahead_window) - later_signups,
            "senior": _person_if_joined(
                F.min(exiting_person).over(lookahead_window), visit_date
            ),
            "senior_seen": _person_if_joined(
                F.min(observed_exit).over(lookahead_window), visit_date
            ),
            "same_stylist": _person_if_joined(
                F.min(observed_exit).over(
                    _current_and_later_window("client_id", "stylist_id")
                ),
                visit_date,
            ),
        }
    )
    has_stylist_match = (
        F.col("stylist_id").isNotNull() & F.col("same_stylist").isNotNull()
    )
    best_match = (
        F.when(is_placeholder, _match_result("placeholder"))
        .when(F.col("namesakes") == 1, _match_result("single"))
        .when(exiting_person.isNotNull(), _match_result("last_visit", exiting_person))
        .when(F.col("present") == 0, _match_result("unmatched"))
        .when(F.col("present") == 1, _match_result("dates", F.col("senior")))
        .when(has_stylist_match, _match_result("stylist", F.col("same_stylist")))
        .otherwise(_match_result("ambiguous", F.coalesce("senior_seen", "senior")))
    )
    return candidates.filter("is_visit").select(
        "client_id",
        "visit_date",
        "stylist_id",
        F.concat_ws("#", "client_id", best_match["person_no"].cast("string")).alias(
            "person_id"
        ),
        "namesakes",
        best_match["evidence"].alias("evidence"),
    )


def _build_timeline(visits: DataFrame, people: DataFrame) -> DataFrame:
    """Return one row per client and date that has a visit, a namesake's signup or a namesake's last visit."""
    signups = people.select(
        "client_id", F.col("since").alias("visit_date"), F.lit(1).alias("joiners")
    )
    person = F.struct("since", "person_no")
    exits = people.select(
        "client_id", F.col("until").alias("visit_date"), person.alias("leaver")
    )
    daily_events = (
        union_by_name([signups, exits])
        .groupBy(*VISIT_KEY)
        .agg(F.sum("joiners").alias("joiners"), F.max("leaver").alias("leaver"))
    )
    visit_events = visits.select(
        *VISIT_KEY, "stylist_id", F.lit(True).alias("is_visit")
    )
    return visit_events.join(daily_events, list(VISIT_KEY), "full").withColumn(
        "joiners", zero_if_null("joiners")
    )


def _current_and_later_window(*partition_cols: str) -> WindowSpec:
    """Return a window over the current row and all later-dated rows in its partition."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc("visit_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _person_if_joined(person: Column, visit_date: Column) -> Column:
    return F.when(person["since"] <= visit_date, person)


def _match_result(evidence: str, person: Column | None = None) -> Column:
    person_no = F.lit(None).cast("int") if person is None else person["person_no"]
    return F.struct(F.lit(evidence).alias("evidence"), person_no.alias("person_no"))
