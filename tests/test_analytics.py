"""Test analytics against hand-computed results and approximate queries against exact counts."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from chairside.analytics import (
    attendance,
    cohorts,
    conversion,
    demand,
    outreach,
    revenue,
    stylists,
)
from chairside.analytics.queries import approx_active_clients, approx_gap_quantiles
from chairside.definitions import build_sql_definition
from chairside.marts.retention import client_retention, overdue_regulars
from chairside.settings import AS_OF, OutreachRule
from tests.odd_data import write_edge_case_tables
from tests.support import (
    make_appointments_df,
    assert_same_rows,
    days_ago,
    make_service_lines_df,
    make_regular_client_sales,
    run_sql,
    sale,
    table,
    collect_sorted_tuples,
    make_visits_df,
)


@pytest.fixture(params=["large", "odd"])
def any_data(request, large_data, tmp_path):
    return (
        large_data
        if request.param == "large"
        else write_edge_case_tables(tmp_path, seed=2)
    )


def test_return_window_includes_day_90_and_excludes_day_91(spark):
    visits = make_visits_df(
        spark,
        [
            *make_regular_client_sales("a", [90], 10),
            *make_regular_client_sales("b", [91], 10),
            *make_regular_client_sales("c", [0], 200),
        ],
    )
    assert collect_sorted_tuples(
        cohorts.first_visit_returns(visits), "client_id", "returned_90d"
    ) == [("a", 1), ("b", 0), ("c", 0)]


def test_cohorts_exclude_recent_clients_even_if_they_returned(spark):
    visits = make_visits_df(
        spark,
        [
            sale("old enough", days_ago(90)),
            *make_regular_client_sales("too new", [9], 80),
        ],
    )
    assert collect_sorted_tuples(cohorts.quarterly_retention(visits, AS_OF)) == [
        (date(2026, 4, 1), 1, 0.0)
    ]
    assert collect_sorted_tuples(
        cohorts.cohort_curves(visits, AS_OF, [30, 90]), "horizon_days", "pct_returned"
    ) == [
        (30, 50.0),
        (90, 0.0),
    ]


def test_survival_curve_right_censors_recent_clients(spark):
    sales = [
        *make_regular_client_sales("a", [10], 100),
        *make_regular_client_sales("b", [30], 100),
        *make_regular_client_sales("c", [25], -5),
        sale("d", days_ago(300)),
    ]
    curve = collect_sorted_tuples(
        cohorts.return_survival_curve(make_visits_df(spark, sales), AS_OF)
    )
    assert_same_rows(curve, [("cut", 10, 4, 1, 0.75), ("cut", 30, 2, 1, 0.375)])


def test_null_revenue_does_not_count_as_unconverted(spark):
    sales = [
        sale("a", AS_OF, 19.99),
        sale("b", AS_OF, 20),
        sale("c", AS_OF, None),
        *make_regular_client_sales("d", [5], 5, price=0),
    ]
    assert collect_sorted_tuples(
        conversion.unconverted_clients(make_visits_df(spark, sales))
    ) == [(3, 1)]


def test_conversion_requires_non_addon_service_on_or_after_consultation_date(spark):
    sales = [
        sale(client, "2026-02-01 15:00", item="Color CONSULTATION") for client in "ab"
    ]
    sales += [
        sale("a", "2026-01-01"),
        sale("a", "2026-03-01", transaction_type="Service Add-on"),
    ]
    sales += [sale("b", "2026-02-01 09:00", item=None)]
    conversions = conversion.consultation_conversion(
        make_service_lines_df(spark, sales)
    )
    assert collect_sorted_tuples(conversions, "client_id", "days_to_convert") == [
        ("a", None),
        ("b", 0),
    ]


def test_growth_decomposes_into_volume_mix_and_price(spark):
    items_by_year = {
        2021: [("Cut", 1)],
        2023: [("Cut", 40), (None, 100)],
        2024: [("Cut", 44), (None, 100), (None, 110), ("New", 7)],
    }
    sales = [
        sale("a", date(year, 1, 1), price, item=item)
        for year in items_by_year
        for item, price in items_by_year[year]
    ]
    assert_same_rows(
        collect_sorted_tuples(
            revenue.growth_decomposition(make_service_lines_df(spark, sales))
        ),
        [(2024, 140, 261, 140.0, -33.0, 14.0)],
    )


def test_value_at_risk_sums_rounded_amounts(spark):
    sales = [
        *make_regular_client_sales("a", [30, 30], 100, price=33.45),
        *make_regular_client_sales("b", [30, 30], 100, price=33.45),
    ]
    overdue_clients = overdue_regulars(
        client_retention(make_visits_df(spark, sales), AS_OF)
    )
    assert collect_sorted_tuples(outreach.value_at_risk(overdue_clients)) == [(2, 200)]


def test_weekly_history_has_no_lookahead(spark):
    mondays = [date(2026, 1, 5) + timedelta(weeks=week) for week in range(8)]
    visits = make_visits_df(
        spark, [sale("a", mondays[week], 10) for week in (0, 1, 2, 6)]
    )
    history = collect_sorted_tuples(
        outreach.weekly_outreach_history(visits, mondays[3], mondays[7])
    )
    assert [row[1:] for row in history] == [
        (0, 0, 0, 0),
        (1, 30, 1, 0),
        (1, 30, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    ]


def test_client_overdue_before_and_after_visit_is_not_counted_as_turnover(spark):
    visits = make_visits_df(
        spark, [sale("a", date(2026, 1, day), 10) for day in (5, 6, 7, 8, 13)]
    )
    history = outreach.weekly_outreach_history(
        visits, date(2026, 1, 12), date(2026, 1, 19), OutreachRule(min_gap_days=1)
    )
    assert [row[1:] for row in collect_sorted_tuples(history)] == [
        (1, 40, 1, 0),
        (1, 50, 0, 0),
    ]


def test_recovery_window_starts_day_after_first_contact_of_month(spark):
    return_offsets = {
        "same day": [0],
        "last day": [56],
        "too late": [57],
        "twice": [1, 2],
    }
    contact_date = date(2026, 1, 10)
    sales = [
        sale(client, contact_date + timedelta(days), days)
        for client in return_offsets
        for days in return_offsets[client]
    ]
    contacts = [
        {"client_id": client, "contacted_at": contacted_at}
        for client in return_offsets
        for contacted_at in (contact_date, "2026-01-31")
    ]
    recovery = outreach.outreach_recovery(
        table(spark, "outreach_contacts", contacts), make_visits_df(spark, sales), AS_OF
    )
    assert collect_sorted_tuples(recovery) == [(date(2026, 1, 1), 4, 2, 0.5, 57)]


def test_heatmap_splits_appointments_by_hour_across_week_boundary(spark):
    sunday_night = {
        "stylist_id": "s",
        "start_at": "2026-03-08 23:30:45",
        "duration_min": 100,
    }
    appointments = make_appointments_df(
        spark,
        [
            sunday_night,
            {**sunday_night, "start_at": "2026-03-01 23:50", "duration_min": 5},
        ],
    )
    slots = [(7, 23, 60), (7, 23, 30), (1, 0, 60), (1, 1, None)]
    schedule = [
        {"stylist_id": "s", "iso_weekday": d, "hour_of_day": h, "available_min": m}
        for d, h, m in slots
    ]
    heatmap = demand.utilization_heatmap(
        appointments, table(spark, "stylist_schedule", schedule)
    )
    assert [row[1:] for row in collect_sorted_tuples(heatmap)] == [
        (1, 0, 60, 60, 1.0),
        (1, 1, 0, 10, None),
        (7, 23, 120, 35, 35 / 120),
    ]


def test_underutilized_period_ends_at_busy_hour_or_schedule_gap(spark):
    booked_minutes_by_hour = {8: 0, 9: 9, 10: 10, 11: 1, 13: 0, 14: 0, 15: 3}
    rows = [
        ("s", 1, hour, 100, minutes, minutes / 100)
        for hour, minutes in booked_minutes_by_hour.items()
    ]
    columns = [
        "stylist_id",
        "iso_weekday",
        "hour_of_day",
        "available_minutes",
        "booked_minutes",
        "utilization",
    ]
    periods = demand.find_underutilized_periods(spark.createDataFrame(rows, columns))
    assert collect_sorted_tuples(
        periods, "from_hour", "until_hour", "idle_minutes"
    ) == [(8, 10, 191), (13, 16, 297)]


def test_seasonality_fills_empty_months(spark):
    months = collect_sorted_tuples(
        demand.seasonality(
            make_visits_df(spark, [sale("a", "2025-01-31"), sale("a", "2026-01-01")]),
            AS_OF,
        )
    )
    assert [row[1] for row in months] == [1, *[0] * 11, 1]
    assert months[6] == (date(2025, 7, 1), 0, 0.083333, -0.083333, 0.0)


def test_redirection_classifies_clients_as_waited_switched_or_lapsed(spark):
    follow_ups = {
        "waited": [("2026-04-01 23:00", "other"), ("2026-04-01 23:00", "wanted")],
        "saw another": [("2026-01-01 10:00", None), ("2026-01-01 11:00", "wanted")],
        "lapsed": [("2026-01-01 09:59", "wanted"), ("2026-04-02 00:00", "wanted")],
    }
    redirected_appointment = {
        "stylist_id": "other",
        "requested_stylist_id": "wanted",
        "start_at": "2026-01-01 10:00",
        "status": "cancelled",
    }
    rows = [{"client_id": client, **redirected_appointment} for client in follow_ups]
    rows += [
        {"client_id": client, "start_at": start_at, "stylist_id": stylist}
        for client in follow_ups
        for start_at, stylist in follow_ups[client]
    ]
    assert collect_sorted_tuples(
        stylists.redirection(make_appointments_df(spark, rows), AS_OF)
    ) == [("wanted", 3, 1, 1, 1)]


def test_rebooking_is_strictly_after_cancellation_and_within_two_weeks(spark):
    booking_times = {
        "at once": "2026-03-01 12:00",
        "in time": "2026-03-15 12:00",
        "late": "2026-03-15 12:00:01",
    }
    no_show = {
        "status": "no-show",
        "appointment_date": "2026-03-01",
        "status_changed_date": "2026-03-01 12:00",
    }
    cancellations = table(
        spark,
        "raw_cancellations",
        [{"client_id": client, **no_show} for client in booking_times] * 2,
    )
    appointments = make_appointments_df(
        spark,
        [
            {"client_id": client, "booked_at": booked_at}
            for client, booked_at in booking_times.items()
        ],
    )
    rebookings = attendance.with_rebooking(
        attendance.get_missed_bookings(cancellations),
        attendance.get_booking_times(appointments),
    )
    assert [
        (row[0], row[3] is not None) for row in collect_sorted_tuples(rebookings)
    ] == [
        ("at once", False),
        ("in time", True),
        ("late", False),
    ]


def test_active_clients_are_estimated_within_five_percent(spark, any_data):
    clients_by_month = {}
    for visit in run_sql(any_data, build_sql_definition("client_visits")).to_pylist():
        clients_by_month.setdefault(visit["visit_date"].replace(day=1), set()).add(
            visit["client_id"]
        )
    estimates = collect_sorted_tuples(approx_active_clients(spark, any_data))
    assert [month for month, *_ in estimates] == sorted(clients_by_month)
    for month, monthly_estimate, trailing_estimate in estimates:
        trailing_year_clients = set().union(
            *(
                ids
                for visit_month, ids in clients_by_month.items()
                if month.replace(year=month.year - 1) < visit_month <= month
            )
        )
        assert monthly_estimate == pytest.approx(
            len(clients_by_month[month]), rel=0.05, abs=2
        )
        assert trailing_estimate == pytest.approx(
            len(trailing_year_clients), rel=0.05, abs=2
        )


def test_gap_quantile_rank_error_is_within_one_percentage_point(spark, any_data):
    gaps_by_category = {}
    query = f"{build_sql_definition('next_visits')} WHERE days_to_next > 0 ORDER BY days_to_next"
    for visit in run_sql(any_data, query).to_pylist():
        gaps_by_category.setdefault(visit["primary_category"], []).append(
            visit["days_to_next"]
        )
    estimates = collect_sorted_tuples(approx_gap_quantiles(spark, any_data))
    assert [row[:2] for row in estimates] == [
        (category, p)
        for category in sorted(gaps_by_category)
        for p in (10, 25, 50, 75, 90)
    ]
    for category, percentile, n_gaps, gap in estimates:
        assert (
            n_gaps == len(gaps_by_category[category])
            and gap in gaps_by_category[category]
        )
        assert (
            100 * bisect_left(gaps_by_category[category], gap)
            <= (percentile + 1) * n_gaps
        )
        assert (
            100 * bisect_right(gaps_by_category[category], gap)
            >= (percentile - 1) * n_gaps
        )
