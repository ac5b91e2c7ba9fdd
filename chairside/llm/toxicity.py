"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). N-grams are extracted within each lowercased,
space-padded word and used as binary features. An insult therefore has the same weight regardless of text length,
and inflected or misspelled forms share most of their n-grams.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from chairside.llm.batches import (
    HASH_MULTIPLIER,
    to_code_points,
    tokenize_words,
    group_into_lists,
    index_in,
    iter_row_slices,
)
from chairside.llm.expressions import to_valid_utf8
from chairside.session import cached, register_pickle_by_value

register_pickle_by_value(__name__)

NGRAM_SIZES = (3, 4, 5, 6, 7, 8)

# Feature selection threshold on an n-gram's absolute log-count ratio minus three standard errors.
_MIN_EVIDENCE = 0.5
_EXAMPLES_PER_TASK = 500


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The hashes of the selected n-grams and the weight each adds to a text's log odds when present."""

    gram_sizes: tuple[int, ...]
    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 50_000,
    gram_sizes: Sequence[int] = NGRAM_SIZES,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity model on the full text of labelled documents.

    Null ids and labels are ignored. Texts are deduplicated, and conflicting labels resolve to toxic. If there is only
    one class, or no n-gram is discriminative, the model predicts the smoothed fraction of toxic examples.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1).
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        max_features: Maximum number of n-grams in the model; those with the most significant ratios are kept.
        l2_penalty: L2 regularization strength, relative to the summed loss.
    """
    sizes = tuple(gram_sizes)
    with cached(_sample_training_examples(documents, labels, max_examples)) as examples:
        n_toxic, n_clean = examples.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        top_features = (
            _compute_log_count_ratios(examples, sizes, n_toxic, n_clean)
            .limit(max_features)
            .toArrow()
        )
        grams = top_features["gram"].to_numpy()
        ratios = top_features["ratio"].to_numpy()
        if not (n_toxic and n_clean and len(grams)):
            return ToxicityModel(
                sizes, grams[:0], ratios[:0], math.log((n_toxic + 0.5) / (n_clean + 1))
            )

        schema = StructType().add("features", VectorUDT()).add("label", "double")
        scaled = examples.mapInArrow(
            partial(_build_scaled_features, sizes, grams, ratios), schema
        )
        # Standardization would undo the scaling, which exists to penalize discriminative n-grams less.
        estimator = LogisticRegression(
            regParam=l2_penalty / (n_toxic + n_clean), standardization=False, maxIter=40
        )
        lr_model = estimator.fit(scaled)
    return ToxicityModel(
        sizes, grams, ratios * lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    A null or empty text is scored by the intercept alone. Duplicate rows and null ids are preserved,
    and other columns are ignored. No shuffle is required.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    scored = texts.mapInArrow(
        partial(_score_batches, model), "doc_id bigint, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a bounded sample, broadcasting its ids to avoid shuffling the corpus."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic") != 0).cast("double").alias("label")
    ).dropna()
    max_label = F.max("label").alias("label")
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(max_label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    n_tasks = min(
        documents.sparkSession.sparkContext.defaultParallelism,
        max_examples // _EXAMPLES_PER_TASK + 1,
    )
    return (
        texts.groupBy(to_valid_utf8("text").alias("text"))
        .agg(max_label)
        .coalesce(n_tasks)
    )


def _compute_log_count_ratios(
    examples: DataFrame, sizes: tuple[int, ...], n_toxic: int, n_clean: int
) -> DataFrame:
    """Return each ``gram`` whose log-count ``ratio`` differs significantly from zero, most significant first."""
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, sizes), "gram bigint, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("gram").agg(
        (F.sum("toxic") + 1).alias("toxic"), (F.sum("clean") + 1).alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    ratio = F.log(toxic / (n_toxic + 2)) - F.log(clean / (n_clean + 2))
    lower_bound = F.abs(ratio) - 3 * F.sqrt(1 / toxic + 1 / clean)
    return (
        counts.where(lower_bound >= _MIN_EVIDENCE)
        .orderBy(lower_bound.desc(), "gram")
        .select("gram", ratio.alias("ratio"))
    )


def _count_ngrams(
    sizes: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches, 1 << 20):
        row_ids, feature_ids, grams = _find_text_ngrams(batch["text"], sizes)
        is_toxic = (batch["label"].to_numpy() == 1)[row_ids]
        toxic, clean = (
            np.bincount(feature_ids[mask], minlength=len(grams))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"gram": grams, "toxic": toxic, "clean": clean})


def _build_scaled_features(
    sizes: tuple[int, ...],
    grams: np.ndarray,
    ratios: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature vectors in the ``VectorUDT`` storage format: type 0, size, indices and values."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    for batch in iter_row_slices(batches):
        n = len(batch)
        row_ids, feature_ids, _ = _find_text_ngrams(batch["text"], sizes, grams)
        type_and_size = [
            pa.array(np.zeros(n, np.int8)),
            pa.array(np.full(n, len(grams), np.int32)),
        ]
        entries = [
            group_into_lists(row_ids, feature_ids, n),
            group_into_lists(row_ids, ratios[feature_ids], n),
        ]
        vectors = pa.StructArray.from_arrays(
            type_and_size + entries, [field.name for field in fields]
        )
        yield pa.record_batch(
            {"features": vectors.cast(pa.struct(fields)), "label": batch["label"]}
        )


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches):
        row_ids, feature_ids, _ = _find_text_ngrams(
            batch["text"], model.gram_sizes, model.grams
        )
        log_odds = model.intercept + np.bincount(
            row_ids, model.weights[feature_ids], len(batch)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": np.exp(-np.logaddexp(0, -log_odds))}
        )


def _find_text_ngrams(
    texts: pa.Array, sizes: tuple[int, ...], grams: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram index) pairs as two arrays, followed by ``grams``.

    ``grams`` defaults to all n-grams found in ``texts``. N-grams are extracted only once per distinct word.
    """
    words, word_row_ids = tokenize_words(texts)
    dict_encoded = words.dictionary_encode()
    word_ids, hashes = _hash_word_ngrams(dict_encoded.dictionary, sizes)
    if grams is None:
        grams = pc.unique(hashes).to_numpy()
    feature_ids = index_in(grams, hashes)
    word_feature_pairs = _distinct_pairs(
        word_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
    )
    features_per_word = group_into_lists(
        *word_feature_pairs, len(dict_encoded.dictionary)
    ).take(dict_encoded.indices)
    row_ids = np.repeat(word_row_ids, features_per_word.value_lengths().to_numpy())
    return *_distinct_pairs(row_ids, features_per_word.values.to_numpy()), grams


def _hash_word_ngrams(
    words: pa.Array, sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's word index and 64-bit hash. Each vectorized step extends all hashes by one character."""
    code_points = to_code_points(
        " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    )
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    word_ends = np.cumsum(padded_lengths)
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), padded_lengths)
    positions = np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint64)
    all_word_ids, all_hashes = [], []
    for size in range(1, max(sizes) + 1):
        in_bounds = positions < word_ends[word_ids]
        word_ids = word_ids[in_bounds]
        positions = positions[in_bounds]
        hashes = (hashes[in_bounds] + code_points[positions]) * HASH_MULTIPLIER
        positions += 1
        if size in sizes:
            all_word_ids.append(word_ids)
            all_hashes.append(hashes.view(np.int64))
    return np.concatenate(all_word_ids), np.concatenate(all_hashes)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = left.astype(np.int64) << 32 | right
    packed.sort()
    is_first_occurrence = np.ones(len(packed), bool)
    is_first_occurrence[1:] = packed[1:] != packed[:-1]
    packed = packed[is_first_occurrence]
    return packed >> 32, packed.astype(np.int32)
