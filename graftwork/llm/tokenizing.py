"""Tokenize blocks of text with the tokenizers library, caching token IDs per distinct word."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from graftwork.llm.workers import find_indices

# Token IDs are passed between operators as binary values of packed little-endian uint32.
ID_TYPE = np.dtype("<u4")

_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 512
_SPACING_PROBE = " One two  three\nfour,\tfive 6 7 's .\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and its end-of-document token ID."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def read(cls, path: str | Path, end_id: int) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = _encoder(self.definition).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))


class _Encoder:
    """A tokenizer with a bounded word cache that persists for the lifetime of the worker.

    The cache is used only if the tokenizer discards whitespace, so that words can be encoded
    independently. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str):
        # Spark allocates only one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        per_word_ids = chain.from_iterable(map(self._ids_of, _SPACING_PROBE.split()))
        self._drops_spaces = self._ids_of(_SPACING_PROBE) == list(per_word_ids)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._drops_spaces:
            encoded_texts = [
                np.array(self._ids_of(text.as_py()), np.uint32) for text in texts
            ]
            return np.concatenate(encoded_texts), np.cumsum(
                [0, *map(len, encoded_texts)]
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._recall(words.dictionary).take(words.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.take(word_lists.offsets).to_numpy(),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token IDs for distinct words, encoding and storing any cache misses."""
        cache_indices = find_indices(self._words, words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        starts = range(0, len(misses), _WORDS_PER_CALL)
        new_ids = (
            self._ids_per_word(new_words.slice(start, _WORDS_PER_CALL))
            for start in starts
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        token_ids = self._word_ids.take(cache_indices)
        if self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            self._words, self._word_ids = words, token_ids
        return token_ids

    def _ids_per_word(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_numpy(zero_copy_only=False).tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


_encoder = lru_cache(maxsize=1)(_Encoder)
