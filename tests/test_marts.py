"""Boundary tests for visit aggregation, visit cadence and the star schema."""

import re
from datetime import date
from decimal import Decimal

from chairside.marts.retention import (
    sort_by_lifetime_revenue,
    client_retention,
    overdue_regulars,
    service_cycles,
)
from chairside.marts.star import dim_clients, dim_stylists, fct_appointments
from chairside.marts.visits import (
    merge_partial_visits,
    aggregate_visits,
    select_visit_facts,
)
from chairside.settings import AS_OF, OutreachRule
from tests.support import (
    make_appointments_df,
    days_ago,
    make_service_lines_df,
    make_regular_client_sales,
    sale,
    table,
    collect_sorted_tuples,
    make_visits_df,
)


def test_visits_require_exact_service_type_and_non_null_client(spark):
    transaction_types = [
        "Services",
        "Service Add-on",
        "services",
        "Services ",
        "Products",
        None,
    ]
    sales = [
        sale(str(txn_type), AS_OF, transaction_type=txn_type)
        for txn_type in transaction_types
    ] + [sale(None, AS_OF)]
    assert collect_sorted_tuples(make_visits_df(spark, sales), "client_id") == [
        ("Service Add-on",),
        ("Services",),
    ]


def test_visit_uses_appointment_date_and_ignores_quantity_and_discount(spark):
    sales = [
        sale("a", "2026-03-02", 40, appointment_date="2026-03-01 23:59", qty=3),
        sale("a", "2026-03-01", 5, discount=5),
    ]
    assert collect_sorted_tuples(
        make_visits_df(spark, sales), "visit_date", "n_services", "service_revenue"
    ) == [(date(2026, 3, 1), 2, 45)]


def test_visit_is_attributed_to_stylist_of_highest_priced_line(spark):
    lines_by_client = {
        "dearest": [("A", 40), ("A", 40), ("B", 60)],
        "nameless": [(None, 90), ("A", 10)],
        "tied": [("B", 50), ("a", 50), ("A", 50)],
        "unpriced": [("A", None)],
    }
    sales = [
        sale(client, AS_OF, price, stylist_id=stylist)
        for client in lines_by_client
        for stylist, price in lines_by_client[client]
    ]
    actual = collect_sorted_tuples(
        make_visits_df(spark, sales), "client_id", "stylist_id", "service_revenue"
    )
    assert actual == [
        ("dearest", "B", 140),
        ("nameless", "A", 100),
        ("tied", "a", 150),
        ("unpriced", None, None),
    ]


def test_merged_partial_visits_match_full_aggregation(spark):
    first_load = [
        sale("a", AS_OF, 40, stylist_id="A", tip=1),
        sale("a", AS_OF, 40, stylist_id="A"),
        sale("b", AS_OF, None),
    ]
    second_load = [
        sale("a", AS_OF, 60, stylist_id="B", source="Phone"),
        sale("a", AS_OF, 99),
    ]
    merged_df = merge_partial_visits(
        make_visits_df(spark, first_load).unionByName(
            make_visits_df(spark, second_load)
        )
    )
    assert collect_sorted_tuples(
        select_visit_facts(merged_df)
    ) == collect_sorted_tuples(
        select_visit_facts(make_visits_df(spark, first_load + second_load))
    )


def test_category_rules_can_be_overridden(spark):
    lines_df = make_service_lines_df(
        spark, [sale("a", AS_OF, item="Haircut"), sale("a", AS_OF, item="BALAYAGE")]
    )
    visits_df = aggregate_visits(
        lines_df, {"paint": ("balayage", "color"), "cut": ("cut",)}
    )
    assert collect_sorted_tuples(visits_df, "primary_category") == [("paint",)]


def test_retention_uses_exact_median_gap_and_includes_future_visits(spark):
    sales = [
        *make_regular_client_sales("a", [10], 26, stylist_id="A"),
        sale("a", days_ago(5)),
        sale("b", days_ago(-3)),
    ]
    retention_df = client_retention(make_visits_df(spark, sales), AS_OF)
    columns = "client_id", "typical_gap_days", "days_since_last", "last_stylist"
    assert collect_sorted_tuples(retention_df, *columns) == [
        ("a", 15.5, 5, "A"),
        ("b", None, -3, None),
    ]


def test_outreach_rule_boundary_values(spark):
    eligible_cases = [([30, 30], 46), ([30, 30], 364), ([7, 7], 200), ([120, 120], 200)]
    ineligible_cases = [
        ([30, 30], 45),
        ([30, 30], 365),
        ([6, 7], 200),
        ([120, 121], 200),
        ([30], 200),
    ]
    sales = [
        line
        for case in eligible_cases + ineligible_cases
        for line in make_regular_client_sales(str(case), *case)
    ]
    retention_df = client_retention(make_visits_df(spark, sales), AS_OF)
    assert collect_sorted_tuples(overdue_regulars(retention_df), "client_id") == sorted(
        (str(case),) for case in eligible_cases
    )
    assert (
        overdue_regulars(
            retention_df, OutreachRule(min_visits=2, gone_after_days=366)
        ).count()
        == 6
    )


def test_outreach_list_rounds_half_away_from_zero_and_sorts_null_revenue_last(spark):
    prices = {"unknown": None, "refunded": -0.5, "best": 33.5}
    sales = [
        line
        for client, price in prices.items()
        for line in make_regular_client_sales(client, [20, 20], 41, price=price)
    ]
    outreach_rows = sort_by_lifetime_revenue(
        overdue_regulars(client_retention(make_visits_df(spark, sales), AS_OF))
    ).collect()
    expected = [
        ("best", 2.1, Decimal(101)),
        ("refunded", 2.1, Decimal(-2)),
        ("unknown", 2.1, None),
    ]
    assert [
        (row.client_id, row.gap_ratio, row.lifetime_revenue) for row in outreach_rows
    ] == expected


def test_category_return_rate_counts_only_visits_at_least_a_year_old(spark):
    sales = [
        *make_regular_client_sales("in time", [365], 0),
        *make_regular_client_sales("too late", [366], 0),
        sale("recent", days_ago(364), item="Keratin"),
    ]
    assert collect_sorted_tuples(
        service_cycles(make_visits_df(spark, sales), AS_OF)
    ) == [
        ("cut", 4, 365.5, 50.0),
        ("keratin", 1, None, None),
    ]


def test_dim_clients_sets_conflicting_attributes_to_null(spark):
    records = [{"gender": "Female", "online_booking": "Allowed"}, {"gender": "female"}]
    customers_df = table(
        spark, "raw_customers", [{"client_id": "a", **record} for record in records]
    )
    sales_df = table(
        spark, "raw_transactions", [sale("b", AS_OF, transaction_type="Products")]
    )
    clients_df = dim_clients(customers_df, sales_df, make_appointments_df(spark, [{}]))
    columns = "client_id", "customer_rows", "gender", "online_booking", "n_visits"
    assert collect_sorted_tuples(clients_df, *columns) == [
        ("a", 2, None, "Allowed", 0),
        ("b", 0, None, None, 0),
    ]


def test_stylist_labels_are_unique(spark, as_if_large):
    appointments_df = make_appointments_df(
        spark,
        [{"stylist_id": f"s{n}", "requested_stylist_id": f"r{n}"} for n in range(400)],
    )
    labels = [
        row.public_label
        for row in dim_stylists(
            table(spark, "raw_transactions", []), appointments_df
        ).collect()
    ]
    assert len(labels) == len(set(labels)) == 800
    assert all(re.fullmatch("Stylist [A-Z]+", label) for label in labels)


def test_client_is_established_only_after_first_visit_date(spark):
    start_times = ["2026-03-01 23:00", "2026-03-02 00:00", None]
    appointments_df = make_appointments_df(
        spark,
        [
            {"client_id": "a", "start_at": start_at, "booked_at": "2026-03-02"}
            for start_at in start_times
        ],
    )
    facts_df = fct_appointments(
        appointments_df, make_service_lines_df(spark, [sale("a", "2026-03-01 09:00")])
    )
    expected = [(1, "first_time", None), (2, "established", 0), (3, "unknown", None)]
    assert (
        collect_sorted_tuples(facts_df, "appointment_id", "tenure", "lead_days")
        == expected
    )
