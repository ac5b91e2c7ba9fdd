"""Quality filtering based on text statistics and on similarity to trusted documents relative to the raw corpus.

Unigrams and bigrams are hashed into buckets, over which the trusted documents and the whole corpus each define a
multinomial, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A document's
score is its log-likelihood ratio between the two per n-gram, and a fixed threshold replaces resampling.
Only built-in functions are used, and n-grams are aggregated map-side, before any shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.expressions import (
    WORD_PATTERN,
    bind,
    map_adjacent_pairs,
    empty_if_null,
    text_hash,
    split_words,
)
from chairside.session import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Log ratios are stored as fixed-point integers at this scale, so their sums do not depend on summation order.
UNITS_PER_NAT = 10_000
_STAT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        max_repeat_percent: Maximum percentage of words covered by repeated trigrams.
        min_score: Minimum score in nats per n-gram. Zero means the text is equally likely under both distributions.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.06


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class LogRatios:
    """Lookup table of the fixed-point log ratio (``units``) per observed ``bucket``, at most ``n_buckets`` rows."""

    table: DataFrame
    n_buckets: int

    def attach(self, df: DataFrame, bucket_col: str) -> DataFrame:
        """Add column ``<bucket_col>_units``, which is null for an unseen bucket."""
        return df.join(
            F.broadcast(self.table.toDF(bucket_col, f"{bucket_col}_units")),
            bucket_col,
            "left",
        )


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = 16,
    max_trusted: int = 200_000,
    smoothing: float = 20.0,
) -> LogRatios:
    """Compute the log ratio of each bucket's probability in trusted documents to its probability in all ``documents``.

    Both are counted in one pass. If there are no trusted words, every ratio is zero and only the base rules apply.

    Args:
        trusted_ids: The ``doc_id`` of known high-quality documents. Null, duplicate and unknown ids are tolerated.
        bucket_bits: The model has ``2 ** bucket_bits`` buckets, which bounds its total size.
        max_trusted: Maximum number of ids used to fit the target distribution, sampled by hash to allow a broadcast.
        smoothing: Pseudocount added to each bucket's trusted count and to its expected count under the corpus, so
            rare buckets have little effect and a document is not penalized for its own n-grams.
    """
    sample = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    tagged = documents.select("doc_id", "text").join(
        F.broadcast(sample.withColumn("mark", F.lit(1))), "doc_id", "left"
    )
    word_rows = _explode_word_buckets(
        tagged.select("mark", split_words("text").alias("words")), 1 << bucket_bits
    )
    ngrams = word_rows.unpivot("mark", ["single", "pair"], "kind", "bucket").filter(
        "bucket IS NOT NULL"
    )
    counts = ngrams.groupBy("bucket").agg(
        F.count("mark").alias("trusted"), F.count("*").alias("raw")
    )

    global_window = Window.partitionBy()
    expected = F.col("raw") * (
        F.sum("trusted").over(global_window) / F.sum("raw").over(global_window)
    )
    log_ratio = F.log((F.col("trusted") + smoothing) / (expected + smoothing))
    scaled_log_ratio = F.round(log_ratio * UNITS_PER_NAT).cast("int").alias("units")
    return LogRatios(
        checkpoint(counts.select("bucket", scaled_log_ratio)), 1 << bucket_bits
    )


def assess_quality(
    documents: DataFrame, log_ratios: LogRatios, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute quality metrics for every row of ``documents``, including duplicate rows and null ids.

    Null text has no words and a score of zero. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``; ``n_dup_lines``,
        the number of lines that contain a word and duplicate an earlier line; ``n_repeat_words``, the number of words
        covered by repeated trigrams; ``base_failed``, whether the text is too short or too repetitive; ``kept``,
        whether it passes both checks and its ``score`` is at or above the threshold.
    """
    assessed = _assess_distinct_documents(documents, log_ratios, rules)
    return assessed.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("text_hash", "copies")


def keep_quality(
    documents: DataFrame, log_ratios: LogRatios, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to the rows that pass :func:`assess_quality`, preserving all columns."""
    join_key = F.struct("doc_id", "text_hash").alias("key")
    rejected = (
        _assess_distinct_documents(documents, log_ratios, rules)
        .filter("NOT kept")
        .select(join_key)
    )
    rows = documents.select("doc_id", text_hash(), F.struct("*").alias("row")).select(
        join_key, "row"
    )
    return rows.join(rejected, "key", "left_anti").select("row.*")


def _assess_distinct_documents(
    documents: DataFrame, log_ratios: LogRatios, rules: QualityRules
) -> DataFrame:
    """Return metrics, the filter result and the row count (``copies``) per distinct ``doc_id`` and ``text_hash``."""
    text = empty_if_null("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    trigrams = F.arrays_zip(
        *[F.slice("words", start, n_trigrams) for start in (1, 2, 3)]
    )
    tokenized = documents.select("doc_id", "text", split_words("text").alias("words"))
    stats = tokenized.withColumn(
        "window_hashes", F.transform(trigrams, lambda trigram: F.xxhash64(trigram))
    ).select(
        "doc_id",
        text_hash(),
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        bind(lines, _count_duplicates).alias("n_dup_lines"),
        _count_repeated_words(F.col("words"), F.col("window_hashes")).alias(
            "n_repeat_words"
        ),
        "words",
    )
    word_rows = log_ratios.attach(
        log_ratios.attach(_explode_word_buckets(stats, log_ratios.n_buckets), "single"),
        "pair",
    )
    doc_totals = word_rows.groupBy("doc_id", "text_hash").agg(
        *[F.max(name).cast("bigint").alias(name) for name in _STAT_COLUMNS],
        F.sum(F.zeroifnull("single_units") + F.zeroifnull("pair_units")).alias("units"),
        (F.count("*") + F.count("pair")).alias("n_grams"),
    )
    n_words = F.col("n_words")
    score = F.col("units") / F.col("n_grams") / UNITS_PER_NAT
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return doc_totals.select(
        "doc_id",
        "text_hash",
        *_STAT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (score >= rules.min_score)).alias("kept"),
        score.alias("score"),
        F.expr("n_grams div greatest(2 * n_words - 1, 1)").alias("copies"),
    )


def _explode_word_buckets(df: DataFrame, n_buckets: int) -> DataFrame:
    """Explode ``words``, adding the buckets of the unigram (``single``) and bigram (``pair``) starting at each word.

    A text with no words still produces one row. A bucket is null if the n-gram does not exist.
    """
    word = F.col("word")
    next_word = F.get("words", F.col("at") + 1)
    buckets = {
        "single": F.when(word.isNotNull(), F.xxhash64(word).bitwiseAND(n_buckets - 1)),
        "pair": F.when(
            next_word.isNotNull(), F.xxhash64(word, next_word).bitwiseAND(n_buckets - 1)
        ),
    }
    return df.select("*", F.posexplode_outer("words").alias("at", "word")).withColumns(
        buckets
    )


def _count_duplicates(items: Column) -> Column:
    """Count array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column, trigram_hashes: Column) -> Column:
    """Count words covered by repeated trigrams. Only trigrams with matching hashes are compared by text."""

    def match_hashes(left: Column, right: Column) -> Column:
        return F.when(
            F.shiftright(left.bitwiseXOR(right), 32) == 0, F.array(left, right)
        ).otherwise(F.array())

    def resolve_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, 3), " ").alias("text"),
            start.alias("start"),
        )

    def locate_repeats(left: Column, right: Column) -> Column:
        positions = F.array(
            *[
                trigram["start"] + offset
                for trigram in (left, right)
                for offset in range(3)
            ]
        )
        return F.when(left["text"] == right["text"], positions).otherwise(F.array())

    # Pack the hash (high 32 bits) and the trigram's position (low 32 bits) into one long for fast sorting.
    by_hash = F.sort_array(
        F.transform(
            trigram_hashes, lambda value, start: F.shiftleft(value, 32).bitwiseOR(start)
        )
    )
    candidates = F.array_distinct(
        bind(
            by_hash,
            lambda ordered: F.flatten(map_adjacent_pairs(ordered, match_hashes)),
        )
    )
    by_text = F.sort_array(F.transform(candidates, resolve_trigram))
    repeated = F.array_distinct(
        bind(
            by_text,
            lambda ordered: F.flatten(map_adjacent_pairs(ordered, locate_repeats)),
        )
    )
    return F.when(_count_duplicates(trigram_hashes) > 0, F.size(repeated)).otherwise(0)
