"""Detect credentials in text: high-recall regexes extract candidates, and a random forest removes false positives.

Features include a candidate's length, character transitions and dictionary word coverage, plus tokens from the
document path and the surrounding text. The model is trained on labelled findings, so it learns the false positives
specific to a corpus: hashes, ids, placeholders and long words.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.batches import iter_row_slices
from chairside.llm.expressions import to_valid_utf8
from chairside.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Credential patterns by kind. Each has one capture group for the value and is compatible with both Python and RE2.
CANDIDATE_PATTERNS = {
    "private_key": r"PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{14,}[A-Za-z0-9+/=])",
    "url_password": r"://[^\s:/@]+:([^\s/@]+)@",
    "assigned": r"""[:=]>?[ \t]{0,8}["'`]?([^\s"'`,;:<>()/=][^\s"'`,;<>()]{7,})""",
    "bare": r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
}

# Words commonly found in placeholder credentials and config key names.
PLACEHOLDER_WORDS = tuple(
    """access account change client config default dummy environ example fake here insert none null password
    placeholder private redacted replace sample secret settings string test todo token value xxxx your""".split()
)

_CANDIDATE_REGEX = re.compile("|".join(CANDIDATE_PATTERNS.values()), re.ASCII)
_CONTEXT_CHARS = 48
_NEIGHBOURS = 4
_CONTEXT_WORD_PATTERN = r"""\p{Lu}?\p{Ll}+|\p{Lu}+|[:=@"']"""
_CHARACTER_CLASSES = 4
_NUM_SHAPE_FEATURES = 7 + _CHARACTER_CLASSES + _CHARACTER_CLASSES**2
_CANDIDATE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()}
    | dict.fromkeys(["kind", "value", "before", "after", "path"], pa.string())
)


@dataclass(frozen=True)
class SecretModel:
    """A fitted feature and random forest pipeline, with the dictionary used to compute word coverage."""

    dictionary: tuple[str, ...]
    forest: PipelineModel


def find_candidates(documents: DataFrame, path: Column | str = "path") -> DataFrame:
    """Extract candidate credentials for scoring or labelling. The result contains the values in plaintext.

    Returns:
        ``doc_id``; ``start`` and ``end`` (exclusive) as zero-based code point offsets; the ``kind`` of pattern; the
        ``value``; the text ``before`` and ``after`` it; and the document's ``path``.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        to_valid_utf8("text").alias("text"),
        to_valid_utf8(path).alias("path"),
    )
    base_schema = "doc_id bigint, start bigint, end bigint, kind string, value string, before string, after string"
    return texts.mapInArrow(_extract_candidates, f"{base_schema}, path string")


def fit_secret_model(
    findings: DataFrame,
    max_findings: int = 4_000,
    dictionary_size: int = 5_000,
    n_trees: int = 30,
    seed: int = 0,
) -> SecretModel:
    """Train the secret classifier. Raises ``ValueError`` unless there are both positive and negative examples.

    Args:
        findings: ``value``, ``before``, ``after`` and ``path`` as returned by :func:`find_candidates`, with nulls
            treated as empty strings, and the label ``is_secret``. Unlabelled rows are ignored.
        max_findings: Maximum number of training rows, sampled by hash.
        dictionary_size: Number of most frequent context words in those rows to use alongside ``PLACEHOLDER_WORDS``.
    """
    text_cols = [
        to_valid_utf8(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    labelled = findings.select(
        *text_cols, F.col("is_secret").cast("double").alias("label")
    ).dropna()
    sample = checkpoint(
        labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError(
            "the labelled findings must include both real secrets and false alarms"
        )

    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\p{L}{4,}"), 0
    )
    word_counts = (
        sample.select(F.explode(words).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
    )
    dictionary = (
        *PLACEHOLDER_WORDS,
        *[row.word for row in word_counts.take(dictionary_size)],
    )
    stages = [
        CountVectorizer(
            inputCol="context", outputCol="context_flags", vocabSize=160, binary=True
        ),
        VectorSizeHint(
            inputCol="shape", size=_NUM_SHAPE_FEATURES, handleInvalid="optimistic"
        ),
        VectorAssembler(inputCols=["shape", "context_flags"], outputCol="features"),
        RandomForestClassifier(
            numTrees=n_trees, maxDepth=10, featureSubsetStrategy="0.2", seed=seed
        ),
    ]
    return SecretModel(
        dictionary,
        Pipeline(stages=stages).fit(checkpoint(_with_features(sample, dictionary))),
    )


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the predicted probability that the value is a secret, to the output of :func:`find_candidates`."""
    predictions = model.forest.transform(
        _with_features(candidates.select(*_CANDIDATE_SCHEMA.names), model.dictionary)
    )
    return predictions.select(
        *_CANDIDATE_SCHEMA.names, vector_to_array("probability")[1].alias("score")
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: Column | str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan every ``text`` in full and return one row per candidate, omitting the raw value. Requires no shuffle.

    Null and empty texts have no candidates, and a null path has no tokens. Duplicate rows produce duplicate findings,
    and null ids are preserved. Other columns are ignored.

    Returns:
        ``doc_id``, ``start``, ``end`` and ``kind`` as in :func:`find_candidates`; ``value_sha256``, for matching
        occurrences of the same value; the ``score``; and ``is_secret``, whether it is at or above the threshold.
    """
    return score_candidates(find_candidates(documents, path), model).select(
        "doc_id",
        "start",
        "end",
        "kind",
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = list(CANDIDATE_PATTERNS)
    for batch in iter_row_slices(batches):
        candidates = []
        # Prefilter with RE2, which is much faster; Python's re is still needed to get the offsets of each match.
        for row in batch.filter(
            pc.match_substring_regex(batch["text"], _CANDIDATE_REGEX.pattern)
        ).to_pylist():
            text = row.pop("text")
            for match in _CANDIDATE_REGEX.finditer(text):
                start, end = match.span(match.lastindex)
                match_info = {
                    "start": start,
                    "end": end,
                    "kind": kinds[match.lastindex - 1],
                    "value": text[start:end],
                }
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                candidates.append(
                    {**row, **match_info, "before": before, "after": after}
                )
        yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)


def _with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add ``shape``, the value's numeric feature vector, and ``context``, tokens prefixed with their location."""

    @F.arrow_udf("array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            automaton.add_word(word)
        automaton.make_automaton()
        for batch in batches:
            yield pa.array(
                [_shape_features(value, automaton) for value in batch.to_pylist()],
                pa.list_(pa.float64()),
            )

    def add_prefix(prefix: str, words: Column) -> Column:
        return F.transform(
            words, lambda word: F.concat(F.lit(f"{prefix}:"), F.lower(word))
        )

    before, after, path = (
        F.regexp_extract_all(name, F.lit(_CONTEXT_WORD_PATTERN), 0)
        for name in ("before", "after", "path")
    )
    context = F.concat(
        add_prefix("before", F.slice(F.reverse(before), 1, _NEIGHBOURS)),
        add_prefix("after", F.slice(after, 1, _NEIGHBOURS // 2)),
        add_prefix("path", path),
    )
    return candidates.withColumns(
        {"shape": array_to_vector(featurize("value")), "context": context}
    )


def _shape_features(value: str, automaton: ahocorasick.Automaton) -> list[float]:
    length = len(value) or 1
    n_pairs = max(len(value) - 1, 1)
    char_classes = [
        0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
        for c in value
    ]
    transitions = Counter(pairwise(char_classes))
    code_point_deltas = Counter(
        abs(ord(prev) - ord(curr)) for prev, curr in pairwise(value)
    )
    matched_positions = {
        i
        for last, size in automaton.iter(value.lower())
        for i in range(last - size + 1, last + 1)
    }
    class_ids = range(_CHARACTER_CLASSES)
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        len(matched_positions) / length,
        sum(c in "0123456789abcdefABCDEF" for c in value) / length,
        code_point_deltas[0] / n_pairs,
        code_point_deltas[1] / n_pairs,
        sum(count for (prev, curr), count in transitions.items() if prev != curr)
        / n_pairs,
        *[char_classes.count(class_id) / length for class_id in class_ids],
        *[
            transitions[prev, curr] / n_pairs
            for prev in class_ids
            for curr in class_ids
        ],
    ]
