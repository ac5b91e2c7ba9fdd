"""Tests for benchmark decontamination, checked against a dynamic programming edit distance reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chairside.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    substring_distance,
)
from chairside.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(0, 1 << 20), (20, 1 << 20), (35, 150)]
)
def test_no_false_negatives_or_false_positives(spark, error_percent, block_bytes):
    rng = random.Random(error_percent)
    items = [rng.choices("abcd", k=rng.randint(3, 16)) for _ in range(14)]
    texts = [rng.choices("abcde", k=rng.randint(0, 40)) for _ in range(120)]
    expected = []
    for doc_id, text in enumerate(texts):
        distances = [
            (reference_edit_distance(item, text), item_id)
            for item_id, item in enumerate(items)
        ]
        matches = [
            (d, item_id)
            for d, item_id in distances
            if d <= len(items[item_id]) * error_percent // 100
        ]
        expected.append(
            (doc_id, bool(matches), len(matches), *min(matches, default=(None, None)))
        )
    documents_df = frame(spark, enumerate(map(" ".join, texts)))
    benchmark_df = frame(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    assert (
        collect_sorted_tuples(
            find_contamination(documents_df, benchmark_df, error_percent, block_bytes)
        )
        == expected
    )


def test_handles_fuzzy_matches_edge_cases_and_long_texts(spark):
    item = "Which planet of our solar system has the most moons?"
    prefix, suffix = item.split(" system ")
    contaminated_rows = [
        (
            20,
            generate_text(1, 500_000)
            + " WHICH planet, of our\nsolar system has most rings",
        ),
        (None, item),
        (None, item),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, prefix),
        (22, suffix),
        (23, "Which moon of our system has the fewest moons?"),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, contaminated_rows + clean_rows).coalesce(1),
        "row matches contaminated item_id",
    )
    benchmark_df = frame(
        spark,
        [(7, item), (7, item), (5, item), (8, None), (9, "?!"), (None, "never seen")],
        ITEMS_SCHEMA,
    )
    contaminated_df = find_contamination(documents_df, benchmark_df).filter(
        "contaminated"
    )
    assert collect_sorted_tuples(contaminated_df) == [
        (None, True, 2, 0, 5),
        (None, True, 2, 0, 5),
        (20, True, 2, 2, 5),
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert (
        clean_df.columns == documents_df.columns
        and collect_sorted_tuples(clean_df, "doc_id", "text") == clean_rows
    )


def test_shared_instruction_prefix_is_not_contamination(spark):
    instruction = "Read the question below and answer it in one short sentence."
    items = [(n, f"{instruction} {generate_text(n, 25)}") for n in range(500)]
    texts = [f"{instruction} {generate_text(1000 + n, 25)}" for n in range(500)] + [
        f"{instruction} " * 500 + items[77][1]
    ]
    result_df = find_contamination(
        frame(spark, enumerate(texts)).coalesce(1), frame(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result_df.filter("contaminated")) == [
        (500, True, 1, 0, 77)
    ]


def test_multi_block_benchmark_preserves_duplicate_and_edge_case_rows(
    spark, as_if_large
):
    items = [(n, generate_text(n, 20)) for n in range(8)]
    contaminated_rows = [(None, " ".join(text for _, text in items))] * 3
    documents_df = with_conflicting_columns(
        frame(spark, [*contaminated_rows, *enumerate(EDGE_CASE_TEXTS)]),
        "digest found row",
    )
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(documents_df, benchmark_df, block_bytes=350)
    assert collect_sorted_tuples(result_df, "doc_id", "n_items") == [(None, 8)] * 3 + [
        (n, 0) for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert collect_sorted_tuples(
        drop_contaminated(documents_df, benchmark_df, block_bytes=350), "doc_id", "text"
    ) == [*enumerate(EDGE_CASE_TEXTS)]


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_handles_empty_benchmark_or_corpus(spark, items):
    assert drop_contaminated(
        frame(spark, enumerate(EDGE_CASE_TEXTS)), frame(spark, items, ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_contamination(
            frame(spark, []), frame(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_all_exact_matches(spark, medium_data):
    items = [row["text"] for row in read_sample_rows(medium_data, "benchmark")]
    documents = read_sample_rows(medium_data, "documents")
    exact_match_ids = {
        row["doc_id"] for row in documents if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, medium_data)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )
