"""Queries that run each corpus operator on its full table in a data directory, using the default settings."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.values import typed_literal
from chairside.llm.decontamination import find_contamination
from chairside.llm.html_extraction import extract_main_text
from chairside.llm.mixing import MixConfig, mix_report, plan_mix, cyclic_weights
from chairside.llm.quality import assess_quality, fit_log_ratios
from chairside.llm.simhash import find_near_duplicate_groups
from chairside.llm.tables import repartition_single_file, read_corpus_table
from chairside.llm.token_shards import (
    sort_by_doc_id,
    read_token_shards,
    write_token_shards,
)
from chairside.llm.tokenizing import Encoding
from chairside.llm.toxicity import fit_toxicity, score_toxicity
from chairside.llm.url_filter import ALLOW, BLOCK, classify_urls
from chairside.sources.folders import unique_work_path

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)
URL_VERDICTS_SQL = Path(__file__).parent / "sql" / "url_verdicts.sql"
MIX_CONFIG = MixConfig(cyclic_weights(1, 2, 3), budget=1.0, max_epochs=3)
ENCODING = Encoding("word_bpe_49k.json", end_id=1, by_word=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules_array = typed_literal(
        URL_RULES, "array<struct<host string, path string, verdict string>>"
    )
    rules = spark.range(0, 1, numPartitions=1).select(F.inline(rules_array))
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to the trusted documents, and quality filter result."""
    documents = _read_documents(spark, data_dir)
    return assess_quality(
        documents, fit_log_ratios(documents, read_trusted_ids(spark, data_dir))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. 20% of documents are ``held_out`` from training for model evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_single_file(read_corpus_table(spark, data_dir, "pages"))
    )


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards in id order, and return per-document metadata read back from the shards."""
    return write_shards_with_checksums(
        sort_by_doc_id(read_corpus_table(spark, data_dir, "documents")), output_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, with its source's size and target."""
    report = mix_report(plan_mix(_read_documents(spark, data_dir), MIX_CONFIG))
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item is the closest match."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def write_shards_with_checksums(
    documents: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token shards, by default to a new work directory, and return each document's offset and checksum."""
    spark = documents.sparkSession
    shard_dir = output_dir or unique_work_path(spark, "token-shards")
    write_token_shards(documents, shard_dir, ENCODING)
    stored_tokens = read_token_shards(spark, shard_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_single_file(read_corpus_table(spark, data_dir, "documents"))
