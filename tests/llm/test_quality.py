"""Tests for text statistics and likelihood ratios against pure Python reference implementations."""

import math
import random
from collections import Counter

import pytest
import xxhash

from chairside.llm.quality import (
    UNITS_PER_NAT,
    LogRatios,
    QualityRules,
    assess_quality,
    fit_log_ratios,
    keep_quality,
)
from chairside.llm.queries import quality_verdicts
from chairside.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples

STATISTICS_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_empty_log_ratios(spark):
    return LogRatios(frame(spark, [], "bucket bigint, units int"), 4)


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def buckets(text, n_buckets):
    unigram_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words(text)]
    bigram_hashes = [
        xxhash.xxh64_intdigest(word.encode(), unigram_hashes[i])
        for i, word in enumerate(words(text)[1:])
    ]
    return [value % n_buckets for value in unigram_hashes + bigram_hashes]


def test_statistics_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "x\n \nx\n \nx \nx\r\n#<a>|", generate_text(1, 150_000)]
    texts += [
        "".join(rng.choices("ab#  \n", k=rng.randint(0, 120))) for _ in range(200)
    ]
    assessed_df = assess_quality(
        frame(spark, enumerate(texts)), make_empty_log_ratios(spark)
    )
    assert collect_sorted_tuples(assessed_df, *STATISTICS_COLUMNS) == [
        (n, *reference_statistics(text)) for n, text in enumerate(texts)
    ]


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(["again"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    texts = [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)]
    assessed_df = assess_quality(
        frame(spark, enumerate(texts)),
        make_empty_log_ratios(spark),
        QualityRules(min_score=0),
    )
    assert collect_sorted_tuples(assessed_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_scores_are_mean_log_ratios_of_trusted_and_raw_multinomials(spark):
    texts = (
        [generate_text(n) for n in range(12)]
        + [generate_text(n).upper() for n in range(4)]
        + EDGE_CASE_TEXTS
    )
    documents_df = frame(spark, enumerate(texts))
    trusted_ids_df = frame(
        spark, [(n,) for n in [*range(8), 0, None, 999]], "doc_id bigint"
    )
    raw_counts, trusted_counts = (
        Counter(b for text in corpus for b in buckets(text, 256))
        for corpus in (texts, texts[:8])
    )
    expected_ratios = [
        math.log(
            (trusted_counts[b] + 20)
            / (raw_counts[b] * trusted_counts.total() / raw_counts.total() + 20)
        )
        for b in range(256)
    ]

    ratios = fit_log_ratios(documents_df, trusted_ids_df, bucket_bits=8)
    assert collect_sorted_tuples(ratios.table) == [
        (b, round(expected_ratios[b] * UNITS_PER_NAT)) for b in sorted(raw_counts)
    ]
    expected_scores = [
        sum(expected_ratios[b] for b in buckets(text, 256))
        / max(len(buckets(text, 256)), 1)
        for text in texts
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            assess_quality(documents_df, ratios), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(expected_scores, abs=1e-4)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, "short"),
        (None, generate_text(2)),
        (None, None),
        (None, None),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, rows), "kept score words key row text_hash mark bucket"
    )
    ratios = fit_log_ratios(
        documents_df, frame(spark, [], "doc_id bigint"), bucket_bits=4
    )
    assert collect_sorted_tuples(ratios.table, "units") == [(0,)] * 16
    expected = [
        (None, False),
        (None, False),
        (None, True),
        (1, False),
        (1, True),
        (1, True),
    ]
    assert (
        collect_sorted_tuples(assess_quality(documents_df, ratios), "doc_id", "kept")
        == expected
    )
    assert collect_sorted_tuples(
        keep_quality(documents_df, ratios)
    ) == collect_sorted_tuples(documents_df.filter("length(text) > 5"))


def test_handles_empty_input(spark):
    empty_df = frame(spark, [])
    assert (
        keep_quality(
            empty_df, fit_log_ratios(empty_df, empty_df, bucket_bits=4)
        ).count()
        == 0
    )


def test_accuracy_on_held_out_labels(spark, medium_data):
    documents_df, labels_df = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    ratios = fit_log_ratios(
        documents_df, labels_df.filter("quality = 1 AND doc_id % 4 > 0")
    )
    assessed_df = (
        assess_quality(documents_df, ratios)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    held_out_df = assessed_df.filter("quality = 0 OR doc_id % 4 = 0").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(held_out_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_query_covers_all_documents_without_python_udfs(spark, small_data):
    result_df = quality_verdicts(spark, small_data)
    expected = [
        (row["doc_id"], *reference_statistics(row["text"]))
        for row in read_sample_rows(small_data, "documents")
    ]
    assert collect_sorted_tuples(result_df, *STATISTICS_COLUMNS) == sorted(expected)
    assert not uses_python_udf(result_df)
