"""Tests for the toxicity classifier on held-out labels and edge-case rows. The toxic terms are synthetic."""

import zlib

import pyarrow as pa
import pytest

from chairside.llm.batches import tokenize_words
from chairside.llm.queries import toxicity_scores
from chairside.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 30)} {'Zwyxquark!' if n % 4 == 0 else ''} {generate_text(-n, 30)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (300, 0),
        (301, 0),
    ]
    rows = [
        *enumerate(texts),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, "no id"),
        (4, texts[4]),
    ]
    return fit_toxicity(
        with_conflicting_columns(frame(spark, rows), "label toxic features"),
        frame(spark, labels, LABELS_SCHEMA),
    )


def test_tokens_are_normalized_to_lowercase_alphanumerics():
    tokens, doc_indices = tokenize_words(pa.array(["It’s ÉTÉ, 42!", "", "-", "日本 x"]))
    assert list(zip(tokens.to_pylist(), doc_indices, strict=True)) == [
        *[(word, 0) for word in ("it", "s", "été", "42")],
        *[(word, 3) for word in "日本x"],
    ]


def test_detects_toxic_term_in_variant_forms_and_at_end_of_long_text(spark, model):
    long_text = generate_text(7, 400_000)
    texts = [f"{long_text} zwyxquark", "You ZWYXQUARKS.", long_text, generate_text(999)]
    scored_df = score_toxicity(frame(spark, enumerate(texts)), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == list(
        enumerate([1, 1, 0, 0])
    )


def test_scores_every_edge_case_row(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    scored_rows = score_toxicity(
        with_conflicting_columns(frame(spark, rows), "score predicted"), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 0.5 and row.predicted == 0 for row in scored_rows
    )
    assert score_toxicity(frame(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([(1, 0)], 0.2), ([(1, 1)], 0.6)]
)
def test_single_class_or_empty_labels_produce_constant_score(spark, labels, score):
    documents_df = frame(spark, [(1, generate_text(1))])
    model = fit_toxicity(documents_df, frame(spark, labels, LABELS_SCHEMA))
    assert score_toxicity(documents_df, model).first().score == pytest.approx(score)


def test_accuracy_on_held_out_labels(spark, large_data):
    scored_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, large_data).collect()
    }
    assert len(scored_by_id) == len(read_sample_rows(large_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    held_out_labels = [
        label
        for label in read_sample_rows(large_data, "labels")
        if scored_by_id[label["doc_id"]].held_out
    ]
    clean_preds, toxic_preds = (
        [
            scored_by_id[label["doc_id"]].predicted
            for label in held_out_labels
            if label["toxic"] == true_class
        ]
        for true_class in (0, 1)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.85
        and sum(clean_preds) / len(clean_preds) < 0.01
    )
