"""Helpers for tasks that work on Arrow batches of text."""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chairside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# An odd 64-bit multiplier for rolling hashes: two to the 64th divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Scripts that are written without spaces, in which each character counts as a word, and the first such code point.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Thai}\p{Lao}\p{Khmer}\p{Hiragana}\p{Katakana}\p{Han}])"
)
_MIN_UNSPACED_CODE_POINT = 0x0E00


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and stop of consecutive runs whose sizes add up to at most ``limit`` beyond that of their first row."""
    changes = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return pairwise([0, *changes.tolist(), len(sizes)] if len(sizes) else [])


def iter_text_slices(
    columns: Iterable[pa.Array], max_bytes: int = 2 << 20
) -> Iterator[pa.Array]:
    """The non-null texts in order and in small slices, so that working memory does not follow the batch size."""
    for texts in columns:
        for start, stop in iter_slice_bounds(
            pc.binary_length(texts).to_numpy(), max_bytes
        ):
            yield texts[start:stop]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """As :func:`text_slices`, for whole rows with a non-null column ``text``."""
    for batch in batches:
        for start, stop in iter_slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[start:stop]


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case runs of letters and digits of all texts in order, and for each the index of its text."""
    strings = texts.to_pylist()
    codes = to_code_points("".join(strings))
    seen = np.flatnonzero(np.bincount(codes))
    folding = np.zeros(seen.max(initial=0) + 1, "<u4")
    folding[seen] = [ord(_normalize_char(chr(code))) for code in seen]
    folded = folding[codes].tobytes().decode("utf-32-le")
    bounds = accumulate(map(len, strings), initial=0)
    plain = pa.array(
        [folded[start:stop] for start, stop in pairwise(bounds)], pa.large_string()
    )
    if folding.max() >= _MIN_UNSPACED_CODE_POINT:
        plain = pc.replace_substring_regex(plain, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    pieces = pc.ascii_split_whitespace(plain)
    filled = pc.not_equal(pieces.values, "")
    return (
        pieces.values.filter(filled),
        pc.list_parent_indices(pieces).filter(filled).to_numpy(),
    )


def group_into_lists(
    owners: np.ndarray, values: np.ndarray, n_owners: int
) -> pa.ListArray:
    """One list per owner, from values that are sorted by owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_owners + 1)).astype(np.int32), values
    )


def index_in(known: pa.Array | np.ndarray, values: pa.Array | np.ndarray) -> np.ndarray:
    """The index of each value's first occurrence in ``known``, or -1."""
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def _normalize_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
