"""Byte-level BPE implemented in Spark expressions, matching the output of tiktoken.

Each task batches documents into blocks, with one row per block holding its distinct words.
Higher-order functions apply the ranked merges to the bytes of each word, then reassemble the token
ids in document order. Merging is the expensive step, so words shared by many blocks are encoded
once up front with the same logic. Documents are never shuffled, and no word can become a hot key.
"""

from __future__ import annotations

import json
from base64 import b64decode, b64encode
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graftwork.llm.documents import sanitized_text
from graftwork.llm.word_blocks import find_common_segments, build_word_blocks
from graftwork.llm.workers import BLOCK_BYTES

Ranks = Mapping[bytes, int]

_SPARK_HASH_SEED = 42

# Each part of a word is packed into one integer. The high bits hold the rank of its merge with the
# next part, and the low bits the position of its first byte. The minimum is the next merge.
_POSITION_BITS = 32
_NO_RANK = (1 << 31) - 1

# Each merge takes time linear in the word length, so longer words are processed in windows.
_WINDOW_BYTES = 256
_REOPENED_TOKENS = 8


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one Base64 token and rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES // 2
) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, regardless of its id. Null or empty text has no tokens.

    Each ``SPLIT_PATTERN`` match is encoded independently; special tokens are treated as plain text.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    encoded_texts = _encode_block_texts(ranks)

    def encode_texts(
        texts: DataFrame, token_cache: Broadcast | None = None
    ) -> DataFrame:
        return build_word_blocks(texts, token_cache, block_bytes).select(
            F.inline(encoded_texts)
        )

    texts = docs.select(F.col("doc_id").alias("key"), sanitized_text().alias("text"))
    # Counting needs far less memory per byte than encoding, so it can use larger blocks.
    common = find_common_segments(texts, 2 * block_bytes).withColumn(
        "key", F.col("text")
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    token_cache = (
        None
        if common.isEmpty()
        else broadcast(encode_texts(common).toArrow().combine_chunks())
    )
    return encode_texts(texts, token_cache).toDF("doc_id", "ids")


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes, substituting U+FFFD for unknown or null ids."""
    tokens_by_id = {rank: b64encode(token).decode() for token, rank in ranks.items()}
    vocab = _large_literal(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
        "array<binary>",
    )
    # Spark can only join string arrays in linear time. The casts preserve the bytes.
    tokens = F.transform(ids, lambda rank: F.get(vocab.cast("array<string>"), rank))
    return F.array_join(tokens, "", "\ufffd").cast("binary")


def _encode_block_texts(ranks: Ranks) -> Column:
    """Return the ``key`` and ``ids`` of each text in a row from ``build_word_blocks``."""
    num_buckets = 1 << len(ranks).bit_length() - 1

    def encode_words(rank_map: Column) -> Column:
        def lookup_rank(piece: Column) -> Column:
            bucket = F.xxhash64(piece).bitwiseAND(num_buckets - 1).cast("int")
            return F.get(rank_map, bucket)[piece]

        return F.transform("words", lambda word: _WordEncoder(word, lookup_rank).ids())

    def assemble_texts(word_ids: Column) -> Column:
        def gather_ids(text: Column) -> Column:
            ids = F.flatten(
                F.transform(text["places"], lambda index: F.get(word_ids, index))
            )
            return F.struct(text["key"].alias("key"), ids.alias("ids"))

        return F.transform("texts", gather_ids)

    return _let(
        F.concat(_let(_build_rank_map(ranks, num_buckets), encode_words), "recalled"),
        assemble_texts,
    )


class _WordEncoder:
    """Builds the expressions that encode one binary word.

    *Cuts* are token boundaries: the 1-based start of each token, then the position after the last.
    """

    def __init__(self, word: Column, lookup_rank: Callable[[Column], Column]):
        self._word = word
        self._rank_of = lookup_rank
        self._end = F.octet_length(word) + 1

    def ids(self) -> Column:
        def boundaries_to_ids(boundaries: Column) -> Column:
            starts = F.slice(boundaries, 1, F.size(boundaries) - 1)
            return F.transform(
                starts, lambda start, i: self._rank(start, F.get(boundaries, i + 1))
            )

        short_word_case = F.when(
            self._end <= _WINDOW_BYTES, self._cuts(F.lit(1), self._end)
        )
        merged_ids = _let(
            short_word_case.otherwise(self._cuts_by_window()), boundaries_to_ids
        )
        return _let(
            self._rank_of(self._word),
            lambda word_rank: F.when(word_rank.isNull(), merged_ids).otherwise(
                F.array(word_rank)
            ),
        )

    def _rank(self, start: Column, stop: Column) -> Column:
        return _let(F.substring(self._word, start, stop - start), self._rank_of)

    def _part(self, start: Column, pair_stop: Column) -> Column:
        rank = F.coalesce(self._rank(start, pair_stop), F.lit(_NO_RANK))
        return F.shiftleft(rank.cast("bigint"), _POSITION_BITS).bitwiseOR(start)

    def _cuts(self, start: Column, stop: Column) -> Column:
        """Return the token boundaries of a byte range, merging lowest rank first, leftmost on ties."""

        def init_part(position: Column) -> Column:
            # The array starts with a null sentinel so that every part has a predecessor.
            return F.when(
                position >= start,
                self._part(position, F.when(position + 2 <= stop, position + 2)),
            )

        def merge_at(parts: Column, index: Column) -> Column:
            def recompute_part(start_index: Column, stop_index: Column) -> Column:
                pair_stop = _position(F.get(parts, stop_index))
                return _let(
                    _position(F.get(parts, start_index)),
                    lambda x: self._part(x, pair_stop),
                )

            updated = F.array(
                recompute_part(index - 2, index + 1),
                recompute_part(index - 1, index + 2),
            )
            suffix = F.slice(parts, index + 2, F.size(parts))
            return F.concat(F.slice(parts, 1, index - 2), updated, suffix)

        def merge_once(parts: Column, _: Column) -> Column:
            def merge(min_part: Column) -> Column:
                index = F.array_position(parts, min_part).cast("int")
                merged = _let(index, lambda i: merge_at(parts, i))
                return F.when(min_part < _NO_RANK << _POSITION_BITS, merged).otherwise(
                    parts
                )

            return _let(F.array_min(parts), merge)

        return F.aggregate(
            F.array_repeat(F.lit(0), stop - start - 1),
            F.transform(F.sequence(start - 1, stop), init_part),
            merge_once,
            lambda parts: F.transform(F.slice(parts, 2, F.size(parts)), _position),
        )

    def _cuts_by_window(self) -> Column:
        """Return the same boundaries as ``_cuts`` for a long word, in roughly linear time.

        Each window is merged together with the last few preceding tokens. If the first of those is
        unchanged, no merge can cross into earlier tokens, so they remain valid.
        Otherwise, merging restarts from the beginning of the word.
        """

        def merge_window(chunks: Column, window_end: Column) -> Column:
            stop = F.least(window_end, self._end)
            last_chunk = F.element_at(chunks, -1)
            num_stable = F.greatest(F.size(last_chunk) - _REOPENED_TOKENS - 1, F.lit(0))
            start = F.get(last_chunk, num_stable)

            def append_chunk(new_chunk: Column) -> Column:
                is_aligned = (start == 1) | (
                    F.get(new_chunk, 1) == F.get(last_chunk, num_stable + 1)
                )
                earlier_chunks = F.slice(chunks, 1, F.size(chunks) - 1)
                appended = F.concat(
                    earlier_chunks,
                    F.array(F.slice(last_chunk, 1, num_stable), new_chunk),
                )
                return F.when(is_aligned, appended).otherwise(
                    F.array(self._cuts(F.lit(1), stop))
                )

            return _let(
                _let(start, lambda start: self._cuts(start, stop)), append_chunk
            )

        step = F.lit(_WINDOW_BYTES)
        window_ends = F.sequence(step, self._end + step - 1, step)
        return F.flatten(
            F.aggregate(
                window_ends, _large_literal([[1]], "array<array<int>>"), merge_window
            )
        )


def _position(part: Column) -> Column:
    return part.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once as the accumulator of an empty aggregate."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _large_literal(value: list, schema: str) -> Column:
    """Build a large constant from one JSON string, which the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _build_rank_map(ranks: Ranks, num_buckets: int) -> Column:
    """Hash-bucket the ranks into many small maps, because a Spark map lookup is a linear scan."""
    entries = [[] for _ in range(num_buckets)]
    for token, rank in ranks.items():
        bucket = xxh64_intdigest(token, _SPARK_HASH_SEED) % num_buckets
        entries[bucket].append({"k": b64encode(token).decode(), "v": rank})
    literal = _large_literal(entries, "array<array<struct<k binary, v int>>>")
    return F.transform(literal, lambda bucket: F.map_from_entries(bucket))
