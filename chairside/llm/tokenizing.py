"""Encode batches of text as token ids using a ``tokenizers`` vocabulary file."""

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chairside.llm.batches import iter_slice_bounds
from chairside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-task word cache limit. On overflow, only the older half is kept, since it holds the frequent words.
_REMEMBERED_WORDS = 1_000_000
_BYTES_PER_CALL = 2_000
# A delimiter that rarely occurs in text. It is inserted between words so that its token id marks their boundaries.
_SEPARATOR = "\x01"
_SAMPLE_TEXT = "It's 42 , naïve\twords\r\n\nand  More\v\f<|x|> e\u0301 \u0301e."


@dataclass(frozen=True)
class Encoding:
    """Tokenizer configuration.

    Attributes:
        vocabulary: Path to a ``tokenizers`` JSON file. Relative paths resolve against ``TOKENIZER_DIR``, if set.
        end_id: End-of-document token id, appended to every document.
        by_word: Encode each distinct word only once per task, which is several times faster. The ids are the same
            only if the tokenizer discards whitespace, so other tokenizers are rejected.
    """

    vocabulary: str
    end_id: int
    by_word: bool = False

    def definition(self) -> bytes:
        """Read the vocabulary file. Its contents are serialized with the tasks, so executors need no local copy."""
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.vocabulary).read_bytes()


class Encoder:
    """A per-task tokenizer built from an :class:`Encoding` and its vocabulary."""

    def __init__(self, encoding: Encoding, tokenizer_json: bytes):
        self._by_word = encoding.by_word
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array([encoding.end_id], self.id_type).tobytes()
        self._words = pa.array([], pa.large_string())
        self._word_ids = self._encode_each([])
        if self._by_word and self._encode_words(
            pa.array([_SAMPLE_TEXT])
        ) != self._encode_each([_SAMPLE_TEXT]):
            raise ValueError(
                f"{encoding.vocabulary} encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text in full as little-endian ``id_type`` ids followed by ``end_id``. Texts must be non-null."""
        id_lists = (
            self._encode_words(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        ids = id_lists.values.to_numpy().astype(self.id_type, copy=False)
        return [
            text_ids.tobytes() + self._end
            for text_ids in np.split(ids, id_lists.offsets.to_numpy()[1:-1])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            map(self._ids, texts), pa.list_(pa.from_numpy_dtype(self.id_type))
        )

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._word_ids = (
                cache[: _REMEMBERED_WORDS // 2]
                for cache in (self._words, self._word_ids)
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        n_cached = len(self._words)
        # Put cached words first so their dictionary indices stay stable; new words are indexed after them.
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        self._words, uncached = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[n_cached:],
        )
        new_words = uncached.to_numpy(zero_copy_only=False).tolist()
        slice_bounds = iter_slice_bounds(
            pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL
        )
        new_word_ids = (
            self._encode_together(new_words[start:stop]) for start, stop in slice_bounds
        )
        self._word_ids = pa.concat_arrays(list(chain([self._word_ids], new_word_ids)))
        ids_per_word = self._word_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode words in one call to halve the cost. Fall back to per-word calls if the separator id is ambiguous."""
        ids = self._ids(f" {_SEPARATOR} ".join(["", *words, ""]))
        separator_positions = np.flatnonzero(ids == ids[:1])
        if (
            len(separator_positions) != len(words) + 1
            or len(self._ids(_SEPARATOR)) != 1
        ):
            return self._encode_each(words)
        offsets = (separator_positions - np.arange(len(separator_positions))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))
