"""Physical plan tests for the most expensive queries."""

import re

import pytest

from chairside.catalog import get_all_queries

QUERIES = get_all_queries()
ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("analytics", "quality")
]


@pytest.fixture
def plan(spark, small_data, capsys, monkeypatch):
    """Return a function that captures a named query's physical plans: one per checkpoint, then the final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )

    def explain(name: str) -> str:
        QUERIES[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_python_udfs_and_cartesian_products(
    as_if_large, plan, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("service_lines", 0),
        ("client_visits", 1),
        ("client_retention", 2),
        ("first_visit_returns", 2),
        ("consultation_conversion", 2),
        ("cohort_curves", 3),
        ("churn_rule_backtest", 3),
        ("weekly_outreach_history", 4),
        ("double_bookings", 2),
        ("load_deltas", 4),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (
        1,
        shuffles,
    )


def test_integrity_checks_scan_transactions_once(plan):
    assert (
        len(re.findall("Location: .*raw_transactions", plan("integrity_checks"))) == 1
    )


def test_visit_aggregation_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("visit_gaps")
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan_text).group(1)
    )
    assert scanned_columns == [
        "checkout_date",
        "appointment_date",
        "transaction_type",
        "client_id",
    ]
    assert "In(transaction_type" in plan_text and "IsNotNull(client_id)" in plan_text
