"""Model tests: out-of-time accuracy, data leakage and valid output on edge-case data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chairside.definitions import build_sql_definition
from chairside.learning import queries
from chairside.learning.forecast import forecast_bookings
from chairside.learning.no_shows import predict_no_shows, with_attendance_history
from chairside.learning.rates import fit_logistic_regression
from chairside.learning.returns import predict_returns
from chairside.learning.segments import client_segments
from chairside.learning.smoothing import holt_winters
from chairside.learning.value import predict_client_value
from chairside.marts.visits import load_visit_details
from chairside.marts.retention import client_retention
from chairside.marts.visits import with_visit_gaps, filter_visits_as_of
from chairside.settings import AS_OF, HISTORY_START
from chairside.sources.tables import read_table
from tests.odd_data import write_edge_case_tables
from tests.support import (
    make_appointments_df,
    assert_same_rows,
    run_sql,
    sale,
    collect_sorted_tuples,
    make_visits_df,
)

CUTOFF = date(2025, 8, 1)


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=6)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    )
    return concordant_pairs / (n_positives * (len(labels) - n_positives))


def test_return_model_auc_and_calibration_on_holdout(spark, large_data):
    scored_pdf = to_pandas(queries.return_model(spark, large_data))
    assert (
        compute_roc_auc(scored_pdf.returned_90d, scored_pdf.return_probability) >= 0.57
    )
    assert scored_pdf.return_probability.mean() == pytest.approx(
        scored_pdf.returned_90d.mean(), abs=0.1
    )


def test_no_show_model_auc_and_calibration_on_holdout(spark, large_data):
    scored_pdf = to_pandas(queries.no_show_model(spark, large_data))
    assert compute_roc_auc(scored_pdf.no_show, scored_pdf.no_show_probability) >= 0.64
    assert scored_pdf.no_show_probability.mean() == pytest.approx(
        scored_pdf.no_show.mean(), abs=0.02
    )


def test_open_booking_scores_predict_eventual_no_shows(spark, large_data):
    labeled_df = read_table(spark, large_data, "appointments").where(
        "status IN ('completed', 'no-show')"
    )
    masked_df = labeled_df.withColumn(
        "status", F.expr(f"IF(start_at >= DATE '{CUTOFF}', 'booked', status)")
    )
    scored_pdf = to_pandas(
        predict_no_shows(masked_df, CUTOFF).join(
            labeled_df.where("start_at < DATE '2025-11-01'"), "appointment_id"
        )
    )
    assert scored_pdf.no_show.isna().all()
    assert (
        compute_roc_auc(scored_pdf.status == "no-show", scored_pdf.no_show_probability)
        >= 0.64
    )


def test_client_value_model_matches_or_beats_past_revenue_baseline(spark, large_data):
    scored_pdf = to_pandas(queries.client_value_model(spark, large_data)).astype(
        {"past_revenue": float, "actual_revenue": float}
    )
    total_revenue = scored_pdf.actual_revenue.sum()
    model_top_revenue, baseline_top_revenue = (
        scored_pdf.nlargest(len(scored_pdf) // 5, rank_col).actual_revenue.sum()
        for rank_col in ("predicted_revenue", "past_revenue")
    )
    assert model_top_revenue >= max(0.75 * total_revenue, baseline_top_revenue)
    assert scored_pdf.predicted_revenue.sum() == pytest.approx(total_revenue, rel=0.25)


def test_five_segments_explain_most_of_the_variance(spark, large_data):
    clients_pdf = to_pandas(queries.client_segments(spark, large_data))
    features = clients_pdf[["recency", "frequency", "spend"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(clients_pdf.segment).transform("mean")
    assert set(clients_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.3 * (scaled**2).to_numpy().sum()


def test_holt_winters_matches_or_beats_seasonal_naive_baseline(spark, large_data):
    forecast_pdf = to_pandas(queries.holt_winters_forecast(spark, large_data))
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().mean() <= (
        forecast_pdf.naive - forecast_pdf.actual
    ).abs().mean()


def test_holt_winters_extrapolates_seasonality_and_is_non_negative():
    seasonal = 20 + 10 * np.sin(np.arange(214) * 2 * np.pi / 52)
    series = np.stack(
        [
            seasonal[:208],
            np.full(208, 7.0),
            np.where(np.arange(208) < 150, seasonal[:208], 0),
        ]
    )
    forecasts = holt_winters(series, period=52, horizon=6)
    assert forecasts[0] == pytest.approx(seasonal[208:], abs=0.5)
    assert forecasts[1] == pytest.approx(7)
    assert ((forecasts[2] >= 0) & (forecasts[2] < 5)).all()


def test_return_model_does_not_leak_future_visits(spark, medium_data):
    visits_df = load_visit_details(spark, medium_data)
    observed_df = with_visit_gaps(visits_df).where(
        F.col("prev_visit").isNull() | (F.col("visit_date") < F.lit(CUTOFF))
    )
    scored_dfs = [
        predict_returns(df, CUTOFF, AS_OF)
        for df in (visits_df, observed_df.select(*visits_df.columns))
    ]
    assert_same_rows(
        *[
            collect_sorted_tuples(scored_df, "client_id", "return_probability")
            for scored_df in scored_dfs
        ]
    )


def test_client_value_model_does_not_leak_future_visits(spark, medium_data):
    visits_df = load_visit_details(spark, medium_data)
    scored_dfs = [
        predict_client_value(df, CUTOFF)
        for df in (visits_df, filter_visits_as_of(visits_df, CUTOFF))
    ]
    assert_same_rows(
        *[
            collect_sorted_tuples(scored_df, "client_id", "predicted_revenue")
            for scored_df in scored_dfs
        ]
    )


def test_forecast_does_not_leak_future_appointments(spark, medium_data):
    appointments_df = read_table(spark, medium_data, "appointments")
    first_week = date(2026, 6, 15)
    history_df = appointments_df.where(F.to_date("start_at") < F.lit(first_week))
    assert_same_rows(
        *[
            collect_sorted_tuples(
                forecast_bookings(df, HISTORY_START, first_week).drop("actual")
            )
            for df in (appointments_df, history_df)
        ]
    )


def test_attendance_history_includes_only_outcomes_before_booking(spark):
    times = [
        ("01-01", "01-10 09:00"),
        ("01-10 12:00", "02-01"),
        ("01-11", "03-01"),
        ("04-01", "01-20"),
        (None, "05-01"),
    ]
    rows = [
        {
            "client_id": "a",
            "booked_at": booked and f"2026-{booked}",
            "start_at": f"2026-{start}",
        }
        for booked, start in times
    ]
    labeled_df = make_appointments_df(spark, rows).withColumn(
        "no_show", F.col("appointment_id").isin(1, 4).cast("bigint")
    )
    history = collect_sorted_tuples(
        with_attendance_history(labeled_df),
        "appointment_id",
        "kept_before",
        "missed_before",
    )
    assert history == [(1, 0, 0), (2, 0, 0), (3, 0, 1), (4, 0, 1), (5, None, None)]


@pytest.mark.parametrize("outcome", ["0", "1", "feature"])
def test_logistic_regression_handles_single_class_and_perfectly_separable_data(
    spark, outcome
):
    train_df = (
        spark.range(20)
        .selectExpr("id % 2 AS feature")
        .selectExpr("feature", f"{outcome} AS outcome")
    )
    test_df = spark.createDataFrame([(0,), (1,), (7,), (None,)], "feature bigint")
    model = fit_logistic_regression(train_df, ["feature"], "outcome")
    assert all(
        0 < probability < 1
        for (probability,) in test_df.select(model.probability()).collect()
    )


def test_identical_clients_share_a_segment(spark):
    retention_df = client_retention(
        make_visits_df(spark, [sale(client, AS_OF, None) for client in "abc"]), AS_OF
    )
    assert {
        row[1:] for row in collect_sorted_tuples(client_segments(retention_df))
    } == {(0.0, 0.0, 0.0, 0)}


@pytest.mark.parametrize(
    ("query", "definition", "highest"),
    [
        (queries.return_model, "held_out_returns", 1),
        (queries.no_show_model, "held_out_no_shows", 1),
        (queries.upcoming_no_show_risk, "open_bookings", 1),
        (queries.client_value_model, "held_out_revenue", 1e9),
        (queries.outreach_by_future_value, "overdue_regulars", 1e9),
        (queries.client_segments, "segment_features", 4),
        (queries.holt_winters_forecast, "held_out_bookings", 1e9),
    ],
)
def test_edge_case_rows_match_sql_and_predictions_are_in_range(
    spark, odd_data, query, definition, highest
):
    scored_rows = collect_sorted_tuples(query(spark, odd_data))
    expected = [
        tuple(row.values())
        for row in run_sql(odd_data, build_sql_definition(definition)).to_pylist()
    ]
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    assert scored_rows and all(0 <= row[-1] <= highest for row in scored_rows)
