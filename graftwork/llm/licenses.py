"""Detect licenses declared in documents through notice text or SPDX identifier tags.

An Aho-Corasick automaton matches all phrases and tags in a single pass over the normalized text,
so scan time does not grow with the number of phrases. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from graftwork.llm import license_expressions
from graftwork.llm.documents import sanitized_text, with_struct_fields
from graftwork.llm.workers import make_row_udf

# Notice phrases that are always reported, even when nested in a longer match.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Other common notice phrases, mapped to their license labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2": "apache-2",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

MALFORMED_TAG = "malformed-tag"

_TAG = "spdx license identifier"
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_AFTER_TAG = re.compile(r"[ \t]*:")
_BLANK_SEPARATORS = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
)

_FINDINGS_SCHEMA = (
    "n_words bigint, "
    "notices array<struct<word bigint, label string, is_base boolean>>, "
    "restriction double"
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each document and add ``n_words``, ``notices`` and ``restriction`` columns.

    Words are runs of digits, letters and non-ASCII characters, so a phrase can match across
    punctuation and line breaks. Matching ignores ASCII case. Each notice has a zero-based starting
    ``word`` index and a ``label``; an SPDX tag produces one notice per license in its expression.
    Phrases nested in a longer match are skipped unless they are in ``BASE_NOTICES``.

    ``restriction`` ranges from 0 (no matches, including null or empty text) to 1 (all rights
    reserved). All notices in a document apply, so the highest score is used. Rows are scanned
    independently, regardless of their ids.
    """
    scan_udf = make_row_udf(
        docs.sparkSession, LicenseScanner(notices).scan, _FINDINGS_SCHEMA
    )
    return with_struct_fields(docs, scan_udf(sanitized_text()))


class _NoticeMatch(NamedTuple):
    start: int
    stop: int
    label: str | None
    is_base: bool


class LicenseScanner:
    """Aho-Corasick matcher for the given notice phrases, ``BASE_NOTICES`` and the SPDX tag."""

    def __init__(self, notices: Mapping[str, str] = NOTICES):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, **BASE_NOTICES, _TAG: None}.items():
            normalized, length = _normalize_words(phrase)
            self._automaton.add_word(
                normalized, (length, label, phrase in BASE_NOTICES)
            )
        self._automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple[int, str, bool]], float]:
        """Return the word count, notices sorted by position, and highest restriction score."""
        normalized, n_words = _normalize_words(text)
        matches = sorted(self._hits(normalized), key=lambda m: (m.start, -m.stop))
        notices, scores, max_stop = [], [0.0], 0
        for match in matches:
            if match.label and (match.is_base or match.stop > max_stop):
                notices.append((match.start, match.label, match.is_base))
                scores.append(license_expressions.get_restriction_score(match.label))
                max_stop = max(max_stop, match.stop)
        for word_index, terms in _parse_spdx_tags(
            text, [m for m in matches if not m.label]
        ):
            notices.extend((word_index, label, False) for label in terms.labels)
            scores.append(terms.restriction)
        return n_words, sorted(notices), max(scores)

    def _hits(self, normalized: str) -> Iterator[_NoticeMatch]:
        n_words = prev_end = 0
        for end, (length, label, is_base) in self._automaton.iter(normalized):
            n_words += normalized.count(" ", prev_end, end)
            prev_end = end
            yield _NoticeMatch(n_words - length, n_words, label, is_base)


def _normalize_words(text: str) -> tuple[str, int]:
    """Return the lowercased, space-padded words (one character per byte) and the word count."""
    words = text.encode().lower().translate(_BLANK_SEPARATORS).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def _parse_spdx_tags(
    text: str, tags: list[_NoticeMatch]
) -> Iterator[tuple[int, license_expressions.LicenseTerms]]:
    """Parse license terms from the original text for each SPDX tag followed by a colon."""
    malformed = license_expressions.evaluate(MALFORMED_TAG)
    words, n_consumed = _WORD.finditer(text), 0
    for tag in tags:
        last_word = next(islice(words, tag.stop - n_consumed - 1, None))
        n_consumed = tag.stop
        if colon := _AFTER_TAG.match(text, last_word.end()):
            yield tag.start, license_expressions.evaluate(
                text, colon.end()
            ) or malformed
