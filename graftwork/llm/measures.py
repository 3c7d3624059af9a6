"""Lazily computed text quality metrics."""

from __future__ import annotations

import string
from collections import Counter
from functools import cached_property

_WHITE_SPACE = string.whitespace.encode()
_SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = bytes(
    code
    for code in range(128)
    if chr(code) not in string.ascii_letters + string.whitespace
)


class TextMetrics:
    """Metrics for a single text. Words are split on ASCII whitespace, and lines on line feeds."""

    def __init__(self, text: str):
        self._n_chars = len(text)
        self._bytes = text.encode()

    @cached_property
    def _words(self) -> list[bytes]:
        return self._bytes.split()

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self._bytes.split(b"\n") if line.strip()]

    def _count(self, characters: bytes) -> int:
        return len(self._bytes) - len(self._bytes.translate(None, characters))

    def _per_word(self, count: int) -> float:
        return count / max(self.n_words, 1)

    @property
    def n_words(self) -> int:
        return len(self._words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return self._n_chars - self._count(_WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        """Number of symbol characters typical of markup, tables and spam."""
        return self._count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a word trigram that occurs more than once."""
        trigrams = list(zip(self._words, self._words[1:], self._words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        return 3 + sum(min(curr - prev, 3) for prev, curr in zip(starts, starts[1:]))

    @property
    def mean_word_length(self) -> float:
        return self._per_word(self.word_chars)

    @property
    def symbols_per_word(self) -> float:
        return self._per_word(self.n_symbols)

    @property
    def stops_per_word(self) -> float:
        return self._per_word(self._count(b".!?"))

    @property
    def repeated_word_share(self) -> float:
        return self._per_word(self.n_repeat_words)

    @property
    def distinct_word_share(self) -> float:
        return self._per_word(len(set(self._words)))

    @property
    def lettered_word_share(self) -> float:
        """Fraction of words containing a letter. All non-ASCII characters count as letters."""
        return self._per_word(len(self._bytes.translate(None, _NOT_LETTERS).split()))

    @property
    def dup_line_share(self) -> float:
        return self.n_dup_lines / max(len(self._lines), 1)

    @property
    def capital_share(self) -> float:
        """Fraction of word characters that are uppercase letters (A-Z)."""
        return self._count(string.ascii_uppercase.encode()) / max(self.word_chars, 1)

    @property
    def digit_share(self) -> float:
        """Fraction of word characters that are digits (0-9)."""
        return self._count(string.digits.encode()) / max(self.word_chars, 1)
