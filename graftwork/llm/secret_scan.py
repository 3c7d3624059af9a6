"""Find and redact credentials in documents.

An Aho-Corasick automaton finds the keywords of all detectors in one pass. Each detector's regex
runs only at its keyword hits, anchored at the hit. Matches must then pass the detector's check,
which validates the credential's embedded checksum if it has one. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from graftwork.llm import checksums
from graftwork.llm.documents import unique_column_name, sanitized_text, with_edited_text
from graftwork.llm.workers import make_row_udf

PLACEHOLDER = "[REDACTED]"

# Hex strings have no keyword, so search for them in a masked copy of the text in which each hex
# digit is replaced with "#" and every other character with a space.
HEX_RUN = "#" * 24

_HEX_SHAPE = bytes(
    ord("#" if chr(code) in "0123456789abcdef" else " ") for code in range(256)
)
_FINDINGS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, value_start bigint>>"
)


class Detector(NamedTuple):
    """Detection rule for one kind of secret.

    A match of ``pattern`` must start with one of the lower-case ``keywords``, ignoring case. The
    secret passed to ``check`` is the named group ``value``, which must end the match, or the full
    match if there is no such group.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[str], bool] = bool


BASE_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    Detector("access", ("akia",), r"AKIA[A-Z0-9]+", lambda value: len(value) >= 20),
    Detector("hex", (HEX_RUN,), r"[0-9a-f]{24,}"),
)

# Detectors based on the published formats of common credentials.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "github",
        ("ghp_", "gho_", "ghr_", "ghs_", "ghu_"),
        r"\bgh[porsu]_[A-Za-z0-9]{36}\b",
        checksums.has_base62_crc,
    ),
    Detector("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", checksums.has_base62_crc),
    Detector(
        "grafana",
        ("glsa_",),
        r"\bglsa_[A-Za-z0-9]{32}_[0-9a-f]{8}\b",
        checksums.has_hex_crc,
    ),
    Detector(
        "age",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[0-9A-Z]{58}\b",
        checksums.has_bech32_check,
    ),
    Detector(
        "wallet",
        ("xprv",),
        r"\bxprv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksums.has_base58_check,
    ),
    Detector(
        "card",
        ("card",),
        r"(?i:\bcard(?:[ _]?(?:number|no\.?))?)[ :=#]{1,4}(?P<value>\d(?:[ -]?\d){12,18})\b",
        checksums.has_luhn_digit,
    ),
    Detector(
        "web_token",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]{16,}",
        checksums.has_web_token_header,
    ),
    Detector(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:\s|\\n)+(?:[\w-]+: [\w,. -]{1,80}|[A-Za-z0-9+/=]{16,}))+"
        r"(?:[A-Za-z0-9+/=\s\\]{0,40}-----END [A-Z ]{1,40}-----)?",
    ),
    Detector("slack", ("xox",), r"\bxox[abprs]-\d+-[A-Za-z0-9-]{10,}"),
    Detector("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    Detector("url_password", ("://",), r"://[^\s/:@]*:(?P<value>[^\s/@\[]+)(?=@)"),
)


class Secret(NamedTuple):
    """A match at code point offsets ``[start, end)``; the secret is ``[value_start, end)``."""

    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``secrets`` array column, sorted by start offset and then by detector order.

    Each detector finds its leftmost non-overlapping matches, then drops those that fail its check.
    Null or empty text has no secrets. Rows are scanned independently, regardless of their ids.
    """
    scan_udf = make_row_udf(
        docs.sparkSession, SecretScanner(detectors).scan, _FINDINGS_SCHEMA
    )
    return docs.withColumn("secrets", scan_udf(sanitized_text()))


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace each secret with ``PLACEHOLDER`` and update ``n_chars`` if present.

    Overlapping or adjacent secrets share one placeholder. Text without secrets, including null
    text, is left unchanged.
    """
    redact_udf = make_row_udf(
        docs.sparkSession, SecretScanner(detectors).redact, "string"
    )
    edited_col = unique_column_name(docs, "edited")
    return with_edited_text(
        docs.withColumn(edited_col, redact_udf(sanitized_text())), edited_col
    )


class SecretScanner:
    """Scans text for secrets using a keyword automaton and the detectors' compiled patterns."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self._detectors = [
            (detector, re.compile(detector.pattern, re.ASCII)) for detector in detectors
        ]
        self._automaton = ahocorasick.Automaton()
        for detector in detectors:
            for keyword in detector.keywords:
                self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Secret]:
        hits = defaultdict(list)
        for keyword, start in self._keyword_hits(text):
            hits[keyword].append(start)
        secrets = []
        for detector, pattern in self._detectors if hits else ():
            starts = sorted(
                start for keyword in detector.keywords for start in hits[keyword]
            )
            secrets.extend(_iter_validated_secrets(text, starts, detector, pattern))
        return sorted(secrets, key=lambda secret: secret.start)

    def redact(self, text: str) -> str | None:
        """Return the redacted text, or None if it contains no secrets."""
        parts, cursor = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in self.scan(text)
        ):
            if not parts or start > cursor:
                parts += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def _keyword_hits(self, text: str) -> Iterator[tuple[str, int]]:
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for end, keyword in self._automaton.iter(ascii_bytes.lower().decode()):
            yield keyword, end + 1 - len(keyword)
        hex_mask = b" " + ascii_bytes.translate(_HEX_SHAPE)
        marker = f" {HEX_RUN}".encode()
        pos = -1
        while (pos := hex_mask.find(marker, pos + 1)) >= 0:
            yield HEX_RUN, pos


def _iter_validated_secrets(
    text: str, starts: Sequence[int], detector: Detector, pattern: re.Pattern
) -> Iterator[Secret]:
    value_group = pattern.groupindex.get("value", 0)
    match_end = 0
    for start in starts:
        if start >= match_end and (match := pattern.match(text, start)):
            match_end = match.end()
            if detector.check(match[value_group]):
                yield Secret(detector.kind, start, match_end, match.start(value_group))
