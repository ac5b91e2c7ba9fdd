"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from chairside.llm.tables import CORPUS_SCHEMAS
from chairside.llm.token_shards import read_token_shards
from chairside.sources.tables import write_table
from tests.llm.corpus import frame, generate_text, with_conflicting_columns

BENCHMARK_TEXT = generate_text(500, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 100), None, "large" if n < 36 else None, None)
    for n in range(40)
]
LOW_QUALITY_DOCS = [
    (50, None, None, None, None),
    (51, "too short", "en", "large", 9),
    (52, "buy now " * 50, "en", "large", 0),
]
LOW_QUALITY_DOCS += [
    (53 + n, " !! ".join(generate_text(70 + n).split()), "en", "large", 0)
    for n in range(3)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (60, CLEAN_DOCS[1][1].replace(" ", "\n"), "en", "large", 0),
    (None, CLEAN_DOCS[2][1], "en", None, 0),
]
CONTAMINATED_DOC = (
    70,
    f"{generate_text(200)} {BENCHMARK_TEXT} {generate_text(201)}",
    "en",
    "large",
    0,
)


def save_corpus(spark, data_dir, documents):
    tables = {
        "documents": documents,
        "labels": [(n, 1, 0) for n in range(20)],
        "benchmark": [(1, BENCHMARK_TEXT)],
    }
    return [
        write_table(frame(spark, rows, CORPUS_SCHEMAS[name]), data_dir, name)
        for name, rows in tables.items()
    ][0]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = str(tmp_path)
    documents_df = with_conflicting_columns(
        save_corpus(
            spark,
            data_dir,
            [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC],
        ),
        "row key score shard",
    )
    input_columns = documents_df.columns
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == input_columns
        documents_df = write_table(stage(spark, documents_df, data_dir), data_dir, name)
        id_counts_by_stage.append(
            Counter(row.doc_id for row in documents_df.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, encoded = id_counts_by_stage
    assert filtered == Counter(
        row[0] for row in [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    )
    assert deduplicated == Counter([*range(40), 70]) and decontaminated == Counter(
        range(40)
    )
    assert [mixed[n] for n in range(36, 40)] == [3] * 4 and mixed.total() == 40
    assert encoded == mixed


@pytest.mark.parametrize("documents", [[], CLEAN_DOCS], ids=["empty", "clean"])
def test_end_to_end_run_writes_readable_shards(spark, tmp_path, documents):
    save_corpus(spark, str(tmp_path), documents)
    metadata_rows = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "shards"))
        .orderBy("start")
        .collect()
    )
    assert (
        len(metadata_rows)
        == len(documents)
        == read_token_shards(spark, str(tmp_path / "shards")).count()
    )
    assert [row.start for row in metadata_rows] == list(
        accumulate((row.n_tokens for row in metadata_rows), initial=0)
    )[:-1]
