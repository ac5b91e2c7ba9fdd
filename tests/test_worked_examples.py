"""Tests for query boundary conditions and rounding, using small inputs with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from chairside.catalog import get_all_queries
from chairside.settings import AS_OF
from tests.support import (
    assert_same_rows,
    days_ago,
    make_regular_client_sales,
    sale,
    save_tables,
    collect_sorted_tuples,
)

JAN, FEB, APR, MAY = (date(2025, month, 1) for month in (1, 2, 4, 5))
MAR_26 = date(2026, 3, 1)
MAY_26 = date(2026, 5, 1)
ADD_ON = {"transaction_type": "Service Add-on", "item": "Scalp Rub"}
COLOR = {"item": "Color", "stylist_id": "s2"}


def sales(*lines):
    return {"raw_transactions": lines}


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def bookings(columns, *rows):
    defaults = {"status": "completed", "stylist_id": "s1", "updated_at": AS_OF}
    return [
        {"appointment_id": n, **defaults, **row}
        for n, row in enumerate(make_rows(columns, *rows))
    ]


def at(day, hour=0, minute=0):
    return datetime(2026, 3, day, hour, minute)


# Client b returns after 91 days. Client c returns after exactly 90 days, on the as-of date.
THREE_CLIENTS = sales(
    sale("a", "2025-01-10", 40.25, tip=2.5, stylist_id="s1"),
    sale("a", "2025-01-10", 10.25, **ADD_ON),
    sale("a", "2025-02-09", 100, **COLOR),
    sale("a", "2025-04-10", 30),
    sale("b", "2025-01-31", 20, stylist_id="s1"),
    sale("b", "2025-05-02", None),
    sale("c", "2026-05-03", 80, **COLOR),
    sale("c", AS_OF, 60, **COLOR),
    sale(None, "2025-06-01", 5),
    sale("a", "2026-02-01", -1.5, transaction_type="Refund"),
)

# March 8 is a Sunday and March 14 is a Saturday. The booking lead times are 6, 1, 31 and -4 days.
MARCH_TABLES = {
    **sales(sale("a", at(8), stylist_id="s1"), sale("a", at(9), stylist_id="s1")),
    "appointments": bookings(
        "client_id stylist_id requested_stylist_id service_name status booked_at start_at duration_min price",
        ("a", "s1", "s1", "Cut", "completed", at(2), at(8, 11, 59), 30, 60),
        ("a", "s1", None, "Cut", "completed", at(8, 13), at(9, 12), 90, 0),
        ("b", "s1", "s2", "Color", "no-show", "2026-02-11", at(14, 17), 60, 100),
        (None, "s2", None, "Color", "cancelled", at(20), at(16, 16, 59), 0, 50),
    ),
    "raw_cancellations": make_rows(
        "client_id appointment_date status service_name",
        *[("b", at(14, 17), "no-show", "Color")] * 2,
        ("a", at(10), "no-show", "Perm"),
    ),
    "raw_services": make_rows("service_name avg_sale", ("Color", 80), ("Color", 91)),
    "raw_customers": [{"client_id": "a"}] * 2,
    "identity_map": make_rows(
        "entity name_key pseudo_id", ("client", "one", "a"), ("client", "other", "z")
    ),
}

# Six regulars are overdue on Monday, June 1. Both clients contacted that week return, as does one of the other four.
CONTACTED_CLIENT_TABLES = {
    **sales(
        *[
            line
            for client in "abcdef"
            for line in make_regular_client_sales(client, [30, 30], 61 + 46)
        ],
        *[
            sale(client, days_ago(61 - day))
            for client, day in (("a", 1), ("b", 56), ("c", 20), ("d", 57))
        ],
    ),
    "outreach_contacts": make_rows(
        "client_id contacted_at",
        ("a", "2026-06-01"),
        ("b", "2026-06-07 23:59"),
        ("c", "2026-06-08"),
    ),
}

EXAMPLES = {
    "visit_gaps": (
        sales(
            *[sale("a", day) for day in ("2025-01-01 23:59", "2025-01-01", FEB)],
            sale(None, FEB),
        ),
        [("a", JAN, None, None), ("a", FEB, JAN, 31)],
    ),
    "top_service_cycles": (
        sales(
            *make_regular_client_sales("a", [10] * 39, 400),
            *make_regular_client_sales("b", [10] * 38, 400, item="Color"),
        ),
        [("cut", 40, 10.0, 97.5)],
    ),
    "fct_revenue": (
        sales(
            sale("a", JAN, 40, tip=3),
            *[sale("a", JAN, 5, **ADD_ON)] * 2,
            sale("a", JAN, -7, transaction_type=None),
        ),
        [(None, JAN, "a", 4, 40, 10, -7, 0, 3, 0)],
    ),
    "monthly_revenue": (
        THREE_CLIENTS,
        [(JAN, 2, 71, 3), (FEB, 1, 100, None), (APR, 1, 30, None), (MAY, 1, None, None)]
        + [(MAY_26, 1, 80, None), (AS_OF, 1, 60, None)],
    ),
    "yearly_revenue": (THREE_CLIENTS, [(2025, 206, 206), (2026, 140, 139)]),
    "category_mix_monthly": (
        THREE_CLIENTS,
        [
            (JAN, "cut", 2, 71),
            (FEB, "color", 1, 100),
            (APR, "cut", 1, 30),
            (MAY, "cut", 1, None),
        ]
        + [(MAY_26, "color", 1, 80), (AS_OF, "color", 1, 60)],
    ),
    "category_spend": (
        THREE_CLIENTS,
        [("color", 3, 80.0, 80 / 33.5), ("cut", 4, 33.5, 1.0)],
    ),
    "cohort_retention_yearly": (THREE_CLIENTS, [(2025, 2, 50.0), (2026, 1, 100.0)]),
    "cohort_lifetime_value": (
        THREE_CLIENTS,
        [(JAN, 2, 200.5, 100.25, 100.25), (MAY_26, 1, 140, 140.0, 140.0)],
    ),
    "cut_to_color_conversion": (THREE_CLIENTS, [(2025, 2, 1, 30.0, 50.5, 65.0)]),
    "addon_attachment": (
        THREE_CLIENTS,
        [(JAN, 2, 1, 0.5), *[(m, 1, 0, 0.0) for m in (FEB, APR, MAY, MAY_26, AS_OF)]],
    ),
    "revenue_concentration": (
        sales(*[sale(f"c{n:02d}", JAN, 10) for n in range(1, 22)]),
        [
            (
                f"c{n:02d}",
                10,
                n,
                n / 21,
                n / 21,
                ["top_10", "top_20", "rest"][(n - 1) // 10],
            )
            for n in range(1, 22)
        ],
    ),
    "revenue_attrition": (
        sales(
            *make_regular_client_sales("a", [20], 30),
            *make_regular_client_sales("b", [20], 31),
            sale("c", days_ago(365)),
            sale("d", days_ago(364)),
        ),
        [("active", 1, 100, 0.4), ("churned", 1, 100, 0.4), ("no_rhythm", 2, 50, 0.2)],
    ),
    "churn_rule_backtest": (
        sales(
            *make_regular_client_sales("a", [60, 60], 455),
            *make_regular_client_sales("b", [60, 60], 456),
            *make_regular_client_sales("c", [9, 9], 385),
            sale("c", AS_OF),
        ),
        [
            ("flat_90_days", 3, 2, 1, 1, 1.0, 0.5),
            ("personal_cycle", 3, 2, 2, 1, 0.5, 0.5),
        ],
    ),
    "reminder_schedule": (
        {
            **sales(
                *make_regular_client_sales("a", [10], 11),
                *make_regular_client_sales("b", [11], 12),
            ),
            "appointments": [],
        },
        [("a", days_ago(11), "cut", AS_OF)],
    ),
    "demand_forecast": (
        sales(
            *[sale("a", date(2025, 8, day), stylist_id="s1") for day in (3, 4, 10, 11)]
        ),
        [
            ("s1", date(2026, 8, 3) + timedelta(weeks=n), visits)
            for n, visits in enumerate([2, 1, 0, 0, 0, 0])
        ],
    ),
    "stylist_retention": (THREE_CLIENTS, [("s1", 2, 1, 0.5), ("s2", 1, 1, 1.0)]),
    "revenue_per_service_hour": (MARCH_TABLES, [("Cut", 2, 60, 2.0, 30.0)]),
    "stylist_productivity": (MARCH_TABLES, [("s1", "Cut", 2, 60, 2.0, 1.0, 30.0)]),
    "request_rate": (MARCH_TABLES, [("s1", 3, 1, 1 / 3), ("s2", 1, 0, 0.0)]),
    "rebook_at_checkout": (MARCH_TABLES, [("s1", 2, 1, 0.5)]),
    "stylist_scorecard": (
        MARCH_TABLES,
        [("s1", 3, 1 / 3, 1.0, 0.5, 30.0, 0), ("s2", 1, 0.0, None, None, None, 0)],
    ),
    "booking_lead_time": (
        MARCH_TABLES,
        [(MAR_26, 3, 38 / 3, 3.5, 6.0, 18.5, 26.0, 1 / 3)],
    ),
    "no_show_rates": (
        MARCH_TABLES,
        [
            (
                dimension,
                bucket,
                n,
                n_cancelled,
                n_no_shows,
                n_cancelled / n,
                n_no_shows / n,
            )
            for dimension, buckets in {
                "all": [("all", 4, 1, 1)],
                "lead": [
                    ("0-1", 1, 0, 0),
                    ("2-7", 1, 0, 0),
                    ("31+", 1, 0, 1),
                    ("unknown", 1, 1, 0),
                ],
                "slot": [
                    ("morning", 1, 0, 0),
                    ("afternoon", 2, 1, 0),
                    ("evening", 1, 0, 1),
                ],
                "tenure": [
                    ("first_time", 2, 0, 1),
                    ("established", 1, 0, 0),
                    ("unknown", 1, 1, 0),
                ],
                "weekday": [("1", 2, 1, 0), ("6", 1, 0, 1), ("7", 1, 0, 0)],
            }.items()
            for bucket, n, n_cancelled, n_no_shows in buckets
        ],
    ),
    "no_show_revenue_loss": (
        MARCH_TABLES,
        [(False, False, 1, 1, 0.0), (True, True, 2, 0, 171.0)],
    ),
    "deposit_policies": (
        MARCH_TABLES,
        [
            ("booked_over_30_days_ahead", 1, 1, 100, 1 / 3, 1.0),
            ("everyone", 3, 1, 100, 1.0, 1.0),
        ]
        + [
            (policy, 2, 1, 100, 2 / 3, 1.0)
            for policy in ("first_time", "first_time_weekend", "weekend")
        ],
    ),
    "reconcile_cancellations": (MARCH_TABLES, [(MAR_26, 1, 1, 0, 0.5)]),
    "integrity_checks": (
        MARCH_TABLES,
        [
            ("duplicate_customers", 1, False),
            ("transaction_stylist", 2, False),
            ("cancellation_service", 1, False),
        ]
        + [("duplicate_lines", 0, True), ("transaction_client", 0, True)]
        + [("appointment_status", 0, True), ("cancellation_status", 0, True)],
    ),
    "identity_source_gaps": (
        MARCH_TABLES,
        [
            (True, True, True, True, 1),
            (False, False, False, True, 1),
            (True, False, False, False, 1),
        ],
    ),
    "load_summary": (
        MARCH_TABLES,
        [
            ("raw_transactions", 2, 15),
            ("raw_customers", 2, 9),
            ("raw_cancellations", 3, 6),
            ("raw_services", 2, 7),
        ]
        + [("client names", 2, None)],
    ),
    "overall_outreach_lift": (CONTACTED_CLIENT_TABLES, [(2, 2, 4, 1, 2, 2, 0.5, 4.0)]),
    "double_bookings": (
        {
            "appointments": bookings(
                "start_at duration_min",
                (at(1, 23), 120),
                (at(1, 23, 30), 30),
                (at(2), 10),
                (at(2), 5),
                (at(2, 1), 9),
            )
        },
        [("s1", at(1, 23, 30), at(2, 0, 10), 40, 4, 3, 45)],
    ),
    "unbilled_appointments": (
        {
            **sales(*[sale("a", at(day)) for day in (7, 11, 13)]),
            "appointments": bookings(
                "client_id start_at", ("a", at(10)), ("a", at(11)), ("b", at(11))
            ),
        },
        [
            (0, "a", "s1", None, None, at(10).date(), at(13).date()),
            (2, "b", "s1", None, None, at(11).date(), None),
        ],
    ),
    "match_refunds": (
        sales(
            *[
                sale("a", at(1, 9), transaction_id=ticket, stylist_id="s1")
                for ticket in ("T1", "T2", None)
            ],
            *[sale("a", at(3), 0), sale("a", at(4, 9, 1))],
            *[
                sale(client, at(4, 9), -5, transaction_type="Refund")
                for client in ("a", None)
            ],
        ),
        [(None, at(4, 9), "a", "Haircut", -5, "T2", at(1, 9), "s1", 3)]
        + [(None, at(4, 9), None, "Haircut", -5, None, None, None, None)],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Return a result future for each example, keyed by query name. Inputs are small, so queries run concurrently."""
    queries = get_all_queries()
    data_dirs = {
        name: save_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda query_name: collect_sorted_tuples(
                    queries[query_name](spark, data_dirs[query_name])
                ),
                name,
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(answers, name):
    assert_same_rows(answers[name].result(), EXAMPLES[name][1])


def test_pct_filled_rounds_half_to_even(spark, tmp_path):
    customers = [
        {"gender": "" if n < 1 else None, "check_ins": 0 if n < 3 else None}
        for n in range(8)
    ]
    profile_df = get_all_queries()["profile_columns"](
        spark, save_tables(tmp_path, **MARCH_TABLES | {"raw_customers": customers})
    )
    populated_columns_df = profile_df.filter(
        "table_name = 'raw_customers' AND n_filled > 0"
    )
    assert collect_sorted_tuples(
        populated_columns_df, "column_name", "n_filled", "pct_filled"
    ) == [("check_ins", 3, 38), ("gender", 1, 12)]
