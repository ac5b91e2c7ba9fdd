"""Convert raw documents to token shards: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage takes the previous stage's output and the data directory from which it reads any auxiliary tables.
"""

from pyspark.sql import DataFrame, SparkSession

from chairside.llm.decontamination import drop_contaminated
from chairside.llm.mixing import mix_sources
from chairside.llm.quality import fit_log_ratios, keep_quality
from chairside.llm.queries import (
    MIX_CONFIG,
    read_trusted_ids,
    write_shards_with_checksums,
)
from chairside.llm.simhash import drop_near_duplicates
from chairside.llm.tables import repartition_single_file, read_corpus_table
from chairside.sources.folders import unique_work_path
from chairside.sources.tables import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to those labelled high quality."""
    docs = repartition_single_file(docs)
    return keep_quality(docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and shuffle the documents into shards."""
    return mix_sources(docs, MIX_CONFIG)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards and return per-document metadata. Rows are not sorted by id, which would undo the shuffle."""
    return write_shards_with_checksums(docs, output_dir)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Shards are written to ``output_dir``, or to a new work directory if it is not given.
    """
    work_dir = unique_work_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (last_name, last_stage) = STAGES
    for name, stage in selection_stages:
        docs = write_table(stage(spark, docs, sf_dir), work_dir, name)
    return write_table(last_stage(spark, docs, sf_dir, output_dir), work_dir, last_name)
