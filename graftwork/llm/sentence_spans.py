"""Deduplicate passages across a corpus using a sliding window (span) over sentences.

Each task hashes spans one block of texts at a time. A span that repeats within its block is a
duplicate regardless of the rest of the corpus, so it is resolved locally. Only the first occurrence
of each span per block is shuffled, once, to be ranked against those from other blocks. As with a
partial aggregate, even a passage shared by a third of all documents sends only one row per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from graftwork.functions.joins import join_aggregate
from graftwork.functions.staging import stage
from graftwork.llm.documents import (
    document_key,
    unique_column_name,
    sanitized_text,
    with_edited_text,
)
from graftwork.llm.workers import (
    Batches,
    expand_ranges,
    group_bounds,
    map_batches,
    make_row_udf,
    split_text_blocks,
)

# Matches terminal punctuation followed by optional closing quotes or brackets and whitespace,
# full-width terminal punctuation, or a newline.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]*(?=\s))\s*"""
)
_SPACED_WORD = re.compile(r"\s*\S+\s*")

# Columns holding the two halves of a span's 128-bit hash.
_HASH = ["hash", "proof"]
# Exceeds the word count of any block, so a value and a word position can be packed into one long.
_POSITIONS = 1 << 31


@dataclass(frozen=True)
class SpanConfig:
    """Length settings for the span that starts at each sentence.

    A span covers ``sentences`` sentences and is extended until it has ``min_words``, because short
    spans repeat by chance. It ends early once it has ``enough_words``, so that passages of a few
    long sentences are also detected. A span also ends at every line end, so that short trailing
    sentences are removed along with the rest of a duplicate paragraph.

    Unpunctuated text forms one long sentence, which would hide any duplicates within it. Sentences
    longer than twice ``enough_words`` are therefore split into chunks, which are treated like
    sentences. An unpunctuated duplicate of that length is then always detected, at any offset.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 0 < self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 0 < min_words <= enough_words"
            )

    def spans(self, texts: Iterable[str]) -> pa.RecordBatch:
        """Return each span's ``hash`` and ``proof``, text index (``row``) and word range."""
        block = _Block(texts)
        sentence_bounds = block.sentence_edges
        text_bounds = block.text_edges
        sentence_spans = self._runs(
            sentence_bounds, text_bounds, np.append(block.line_ends, text_bounds)
        )

        is_long = np.diff(sentence_bounds) > 2 * self.enough_words
        chunk_bounds = np.union1d(
            sentence_bounds, block.winnow(is_long, self.enough_words // 2 + 1)
        )
        chunk_spans = self._runs(chunk_bounds, sentence_bounds, sentence_bounds)
        in_long_sentence = is_long[_find_intervals(chunk_spans[0], sentence_bounds)]

        start, stop = np.hstack([sentence_spans, chunk_spans[:, in_long_sentence]])
        digests = np.fromiter(
            map(xxh3_128_digest, block.words(start, stop)), "S16", len(start)
        )
        row = _find_intervals(start, text_bounds)
        location = row, start - text_bounds[row], stop - text_bounds[row]
        hash_halves = digests.view("<i8").reshape(-1, 2).T
        return pa.record_batch(
            [*hash_halves, *location], names=[*_HASH, "row", "start", "stop"]
        )

    def _runs(
        self, bounds: np.ndarray, hard_bounds: np.ndarray, required_stops: np.ndarray
    ) -> np.ndarray:
        """Return the starts and stops of the shortest span starting at each of ``bounds`` or
        ending at each of ``required_stops``, excluding spans that cross ``hard_bounds``.
        """
        min_stop_idx = np.searchsorted(bounds, bounds + self.min_words)
        max_stop_idx = np.searchsorted(bounds, bounds + self.enough_words)
        stop_idx = np.clip(
            np.arange(len(bounds)) + self.sentences, min_stop_idx, max_stop_idx
        )
        stops = bounds[stop_idx[stop_idx < len(bounds)]]

        missing_stops = np.setdiff1d(required_stops, stops)
        start_idx = np.searchsorted(stops, missing_stops) - 1
        extended_spans = np.stack([bounds[start_idx], missing_stops])[:, start_idx >= 0]
        spans = np.hstack([np.stack([bounds[: len(stops)], stops]), extended_spans])
        return spans[
            :, spans[1] <= hard_bounds[_find_intervals(spans[0], hard_bounds) + 1]
        ]


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig(), counts: bool = True
) -> DataFrame:
    """Remove sentences covered by a span that also occurs earlier, keeping every row.

    Occurrences are ordered by ``doc_id`` (nulls last, ties broken by text hash), then by position
    in the text. Spans must match exactly after whitespace normalization.

    Updates ``text`` and, if present, ``n_chars``. If ``counts`` is true, adds
    ``n_removed_sentences``, ``n_removed_words`` and ``n_removed_chars``; a partially removed long
    sentence counts as removed. A text may become empty. Texts with nothing to remove, including
    nulls and those shorter than a span, are unchanged. Rows with the same id and text are treated
    as one document and get the same result.
    """
    key_col, ranges_col, result_col, edited_col = (
        unique_column_name(docs, name) for name in ("key", "cuts", "cut", "edited")
    )
    duplicates = _find_duplicate_spans(docs, shape).groupBy(F.col("key").alias(key_col))
    ranges_by_doc = duplicates.agg(
        F.collect_set(F.struct("start", "stop")).alias(ranges_col)
    )

    return_type = "text string, sentences bigint, words bigint, chars bigint"
    remove_udf = make_row_udf(docs.sparkSession, _remove_ranges, return_type)
    affected_text = F.when(F.col(ranges_col).isNotNull(), sanitized_text())
    units = ("sentences", "words", "chars") if counts else ()
    removed_counts = {f"n_removed_{unit}": F.col(result_col)[unit] for unit in units}
    deduplicated = (
        join_aggregate(
            docs.withColumn(key_col, document_key()), ranges_by_doc, [key_col]
        )
        .withColumn(
            result_col,
            remove_udf(
                affected_text, F.col(ranges_col)["start"], F.col(ranges_col)["stop"]
            ),
        )
        .withColumns({edited_col: F.col(result_col)["text"], **removed_counts})
    )
    return with_edited_text(deduplicated, edited_col).drop(
        key_col, ranges_col, result_col
    )


def compute_span_hashes(docs: DataFrame, shape: SpanConfig = SpanConfig()) -> DataFrame:
    """Return ``(key, start, stop, hash, proof)`` for the first occurrence of each span per block.

    Additional rows with a null hash hold the word ranges covered by duplicates within the block.
    """
    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start bigint, stop bigint, hash bigint, proof bigint"
    return map_batches(texts, partial(_hash_blocks, shape=shape), schema)


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, preserving the trailing whitespace of each."""
    indent = len(text) - len(text.lstrip())
    ends = [match.end() for match in _SENTENCE_END.finditer(text, indent)]
    return [
        text[start:stop]
        for start, stop in pairwise([0, *ends, len(text)])
        if start < stop
    ]


def _find_duplicate_spans(docs: DataFrame, shape: SpanConfig) -> DataFrame:
    # Materialize the spans: a rerun task may form different blocks and resolve different spans.
    spans = stage(compute_span_hashes(docs, shape))
    is_local_duplicate = F.col("hash").isNull()
    # Copies of a row get the same rank, so they do not mark each other's spans as duplicates.
    rank = F.rank().over(Window.partitionBy(_HASH).orderBy("key", "start"))
    global_duplicates = (
        spans.filter(~is_local_duplicate)
        .withColumn("rank", rank)
        .filter(F.col("rank") > 1)
    )
    return global_duplicates.drop("rank").unionByName(spans.filter(is_local_duplicate))


class _Block:
    """Texts concatenated into one word sequence, with text, line and sentence boundaries."""

    def __init__(self, texts: Iterable[str]):
        normalized = []
        text_lengths = [0]
        sentence_lengths = [0]
        ends_line = [False]
        for text in texts:
            sentences = split_sentences(text.lstrip())
            words = [sentence.split() for sentence in sentences]
            normalized.append(" ".join([*chain.from_iterable(words), ""]).encode())
            text_lengths.append(sum(map(len, words)))
            sentence_lengths.extend(map(len, words))
            ends_line.extend(["\n" in sentence for sentence in sentences])
        self.text_edges = np.cumsum(text_lengths)
        self.sentence_edges = np.cumsum(sentence_lengths)
        self.line_ends = self.sentence_edges[ends_line]
        self._spaced = b"".join(normalized)
        spaces = np.flatnonzero(np.frombuffer(self._spaced, np.uint8) == ord(" "))
        self._offsets = np.append(0, spaces + 1)

    def words(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each range, joined by single spaces."""
        ranges = map(slice, self._offsets[starts].data, (self._offsets[stops] - 1).data)
        return map(self._spaced.__getitem__, ranges)

    def winnow(self, sentence_mask: np.ndarray, window_size: int) -> np.ndarray:
        """Return split points for the selected sentences, after each window's minimum-hash word.

        Split points depend only on nearby words, so copies of a passage are chunked the same way.
        """
        bounds = self.sentence_edges
        sentence_idx, pos = expand_ranges(
            bounds[:-1][sentence_mask], np.diff(bounds)[sentence_mask]
        )
        hashes = np.fromiter(
            map(xxh32_intdigest, self.words(pos, pos + 1)), np.int64, len(pos)
        )
        packed = hashes * _POSITIONS + pos
        n_windows = max(len(pos) - window_size + 1, 0)
        minima = reduce(
            np.minimum, (packed[shift:][:n_windows] for shift in range(window_size))
        )
        return (
            minima[sentence_idx[:n_windows] == sentence_idx[window_size - 1 :]]
            % _POSITIONS
            + 1
        )


def _find_intervals(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, side="right") - 1


def _hash_blocks(batches: Batches, shape: SpanConfig) -> Batches:
    for block in split_text_blocks(batches):
        row_by_key = {
            tuple(key.values()): row for row, key in enumerate(block["key"].to_pylist())
        }
        sorted_rows = [row_by_key[key] for key in sorted(row_by_key)]
        keys, texts = block["key"].take(sorted_rows), block["text"]
        spans = shape.spans(texts[row].as_py() for row in sorted_rows)
        if not len(spans):
            continue
        spans = spans.sort_by(
            [(name, "ascending") for name in (*_HASH, "row", "start")]
        )
        is_first = np.zeros(len(spans), bool)
        is_first[group_bounds(spans, _HASH)[:-1]] = True
        for span_batch in spans.filter(is_first), _merge_overlapping_spans(
            spans.filter(~is_first)
        ):
            ranges = span_batch.select(["start", "stop", *_HASH])
            yield ranges.add_column(0, "key", keys.take(span_batch["row"]))


def _merge_overlapping_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each text. The results have null hashes."""
    row = spans["row"].to_numpy() * _POSITIONS
    starts, stops = (
        np.sort(row + spans[name].to_numpy()) for name in ("start", "stop")
    )
    overlaps = np.flatnonzero(starts[1:] <= stops[:-1])
    row, start = np.divmod(np.delete(starts, overlaps + 1), _POSITIONS)
    stop = np.delete(stops, overlaps) % _POSITIONS
    null_hashes = pa.nulls(len(row), pa.int64())
    return pa.record_batch(
        [null_hashes, null_hashes, row, start, stop], schema=spans.schema
    )


def _remove_ranges(text: str | None, starts: list[int], stops: list[int]) -> tuple:
    if text is None:
        return None, 0, 0, 0
    removal_mask = bytearray(len(text))
    for start, stop in zip(starts, stops):
        removal_mask[start:stop] = b"\x01" * (stop - start)
    parts, n_removed_sentences, stop = [], 0, 0
    for sentence in split_sentences(text):
        start, stop = stop, stop + len(sentence.split())
        n_removed_words = removal_mask.count(1, start, stop)
        if not n_removed_words:
            parts.append(sentence)
            continue
        n_removed_sentences += 1
        if n_removed_words < stop - start:
            words = zip(_SPACED_WORD.findall(sentence), removal_mask[start:stop])
            parts.append("".join(word for word, is_removed in words if not is_removed))
        trailing_whitespace = sentence[len(sentence.rstrip()) :]
        if parts and "\n" in trailing_whitespace and "\n" not in parts[-1].lstrip():
            # Preserve the line break after the removed words so that two lines are not merged.
            parts[-1] = parts[-1].rstrip() + trailing_whitespace
    remaining = "".join(parts)
    return (
        remaining,
        n_removed_sentences,
        removal_mask.count(1),
        len(text) - len(remaining),
    )
