"""Tests for SimHash fingerprints, Hamming links and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from chairside.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_links,
)
from chairside.llm.queries import simhash_groups
from chairside.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    )


@pytest.mark.parametrize("max_distance", [0, 2, 4])
def test_threshold_allocation_is_valid_and_minimizes_cost(max_distance):
    costs = (
        np.random.default_rng(0)
        .integers(0, 50, (3, 4, 40))
        .cumsum(axis=1)
        .astype(float)
    )
    valid_allocations = [
        allocation
        for allocation in product(range(4), repeat=3)
        if sum(allocation) == max_distance + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs, max_distance).T):
        assert thresholds.sum() == max_distance - 3 + 1
        assert costs[range(3), thresholds + 1, row].sum() == min(
            costs[range(3), allocation, row].sum() for allocation in valid_allocations
        )


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(12) % 3
    partitions = group_correlated_bits(
        np.where(bit_groups[:, None] == bit_groups, -0.9, 0.01), 3
    )
    assert sorted(partitions) == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 64), (1, 4), (2, 1), (2, 16), (2, 1000), (3, 100)]
)
def test_hamming_link_components_match_brute_force(
    spark, as_if_large, max_distance, crowd
):
    rng = random.Random(crowd)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *[rng.getrandbits(64) & ~0xFFFFF for _ in range(100)]]
    fingerprints = {
        flip_random_bits(centre, rng.randint(0, 3))
        for centre in centres + centres[:3] * 40
        for _ in range(3)
    }
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = collect_sorted_tuples(
        find_hamming_links(
            frame(spark, zip(fingerprints), "fingerprint bigint"), max_distance, crowd
        )
    )
    brute_force_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert all(0 < distance(*pair) <= max_distance for pair in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, brute_force_edges)


def test_groups_match_reference_for_duplicate_edge_case_and_long_texts(
    spark, as_if_large
):
    original = generate_text(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 100_000),
        original.upper(),
        *[original] * 40,
    ]
    texts += [f"{original} {generate_text(n, 3)}" for n in range(60)]
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(frame(spark, enumerate(texts)), crowd=8)
    )
    assert [
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ] == reference_duplicate_groups(dict(enumerate(texts)))


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a = generate_text(1)
    b = generate_text(2)
    c = generate_text(3)
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (9, b),
        (None, c),
        (None, c),
        (3, None),
        (2, " "),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, rows), "identity row copy fingerprint text_hash words start"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (2, " "),
        (5, a),
        (9, b),
    ]
    expected_components = [
        (None, None),
        (None, None),
        (None, 5),
        (2, 2),
        (3, 2),
        (5, 5),
        (5, 5),
        (9, 5),
        (9, 9),
    ]
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(documents_df), "doc_id", "component_id"
        )
        == expected_components
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(frame(spark, [])).count()
        == drop_near_duplicates(frame(spark, [])).count()
        == 0
    )


def test_query_matches_brute_force(spark, small_data):
    expected = reference_duplicate_groups(
        {
            row["doc_id"]: row["text"]
            for row in read_sample_rows(small_data, "documents")
        }
    )
    assert collect_sorted_tuples(simhash_groups(spark, small_data)) == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
