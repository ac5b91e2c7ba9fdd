"""Tests for secret candidate detection and the random forest classifier. All credentials here are synthetic."""

import random
import string

import pytest

from chairside.llm.secret_scan import find_candidates, fit_secret_model, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

FILES_SCHEMA = "doc_id bigint, text string, path string"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def labelled_file(doc_id):
    """Build a labelled file. Each false positive differs from a true secret in one way: context, path, words or characters."""
    rng = random.Random(doc_id)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    placeholder = "_".join(
        rng.choices(["your", "token", "here", "example", "secret"], k=4)
    )
    line, path, is_secret = [
        (f'token = "{key}"', "src/app.py", True),
        (f"password: {key}", "deploy/live.yaml", True),
        (f'checksum = "{key}"', "src/app.py", False),
        (f'token = "{key}"', "tests/fixtures.py", False),
        (f'token = "{placeholder}"', "src/app.py", False),
        (f'token = "{key[0] * len(key)}"', "src/app.py", False),
    ][doc_id % 6]
    return (
        doc_id,
        f"{generate_text(doc_id, 10)}\n{line}\n{generate_text(-doc_id, 10)}",
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    files_df = frame(
        spark, map(labelled_file, range(600)), f"{FILES_SCHEMA}, is_secret boolean"
    )
    findings_df = find_candidates(files_df).join(
        files_df.select("doc_id", "is_secret"), "doc_id"
    )
    edge_cases_df = frame(
        spark,
        [(None, None, None, None, False), ("unlabelled", "", "", "", None)],
        FINDINGS_SCHEMA,
    )
    return fit_secret_model(
        findings_df.unionByName(edge_cases_df, allowMissingColumns=True)
    )


def test_offsets_are_in_code_points_for_each_candidate_kind(spark):
    text = "😀 x = 'hunter2hunter2' db://me:pw@host short: no AAAABBBBCCCCDDDD1234 "
    text += "PRIVATE KEY-----\nQUJDREVG\nR0hJSktM\n---"
    candidates = (
        find_candidates(frame(spark, [(1, text, None)], FILES_SCHEMA))
        .orderBy("start")
        .collect()
    )
    assert [(row.kind, text[row.start : row.end]) for row in candidates] == [
        ("assigned", "hunter2hunter2"),
        ("url_password", "pw"),
        ("bare", "AAAABBBBCCCCDDDD1234"),
        ("private_key", "QUJDREVG\nR0hJSktM"),
    ]


def test_rejects_false_positives_in_held_out_files(spark, model):
    files = [labelled_file(doc_id) for doc_id in range(1000, 1240)]
    predictions = collect_sorted_tuples(
        scan_secrets(frame(spark, [file[:3] for file in files], FILES_SCHEMA), model),
        "doc_id",
        "is_secret",
    )
    assert sum(
        prediction == (file[0], file[3])
        for prediction, file in zip(predictions, files, strict=True)
    ) >= 0.97 * len(files)


def test_handles_edge_case_rows_and_long_texts(spark, model):
    _, text, path, _ = labelled_file(6)
    rows = [
        *[(n, edge_case, None) for n, edge_case in enumerate(EDGE_CASE_TEXTS)],
        (None, text, path),
        (None, text, path),
    ]
    rows += [
        (20, f"{generate_text(1, 400_000)} {text}", path),
        (21, "a" * 100_000, path),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, rows, FILES_SCHEMA), "value score start features"
    )
    findings_df = scan_secrets(documents_df, model)
    assert "value" not in findings_df.columns
    assert collect_sorted_tuples(findings_df, "doc_id", "is_secret") == [
        (None, True),
        (None, True),
        (20, True),
        (21, False),
    ]
    assert scan_secrets(frame(spark, [], FILES_SCHEMA), model).collect() == []


def test_fit_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="both"):
        fit_secret_model(frame(spark, [("x", "", "", "", True)], FINDINGS_SCHEMA))
