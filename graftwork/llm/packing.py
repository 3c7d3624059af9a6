"""Pack documents into fixed-length training sequences using bounded-space online bin packing.

Each partition keeps a limited number of open windows (bins) and places pieces by best fit. When
a piece fits in none and the limit is reached, the fullest window is emitted. Only windows still
open at the end are shuffled, and they are merged hierarchically with bounded fan-in.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from graftwork.functions.joins import union_all
from graftwork.functions.staging import stage
from graftwork.llm.documents import sanitized_text
from graftwork.llm.tokenizing import ID_TYPE, Vocabulary
from graftwork.llm.workers import Batches, map_batches, split_text_blocks

_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_BATCH = 512

# Bit widths within a sequence id, which packs the merge level, packer id and a counter.
_PACKER_BITS, _COUNTER_BITS = 26, 32

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PACKED = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "packer": pa.int64(),
        "is_open": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


class Window(NamedTuple):
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece]


_ROOM = attrgetter("room")


@dataclass(frozen=True)
class Packer:
    """Best-fit sequence packer and its settings.

    Documents are split into chunks of at most ``length`` tokens. A chunk is split further only to
    fill a window that would otherwise be emitted with more than ``max_padding`` unused positions.
    Each merge combines the open windows of up to ``fan_in`` packers.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    fan_in: int = 8

    def __post_init__(self) -> None:
        if (
            self.open_windows < 1
            or self.fan_in < 2
            or not 0 <= self.max_padding < self.length
        ):
            raise ValueError(
                "needs open_windows >= 1, fan_in >= 2 and 0 <= max_padding < length"
            )

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces and yield windows as they close, followed by those still open."""
        windows: list[Window] = []
        for piece in pieces:
            for start in range(0, piece.length, self.length):
                yield from self._place(piece.part(start, start + self.length), windows)
        yield from windows

    def merge(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Repack pieces using best-fit decreasing, leaving at most one underfilled window."""
        remaining_pieces = []
        for window in self.pack(sorted(pieces, key=attrgetter("length"), reverse=True)):
            if window.room > self.max_padding:
                remaining_pieces.extend(window.pieces)
            else:
                yield window
        yield from replace(self, open_windows=1).pack(remaining_pieces)

    def _place(self, piece: Piece, windows: list[Window]) -> Iterator[Window]:
        """Place a piece and yield closed windows. ``windows`` stays sorted by free capacity."""
        if piece.length == self.length:
            yield Window(0, [piece])
            return
        if len(windows) == self.open_windows and windows[-1].room < piece.length:
            capacity, pieces = windows.pop(0)
            if capacity > self.max_padding:
                pieces.append(piece.part(0, capacity))
                piece = piece.part(capacity, piece.length)
                capacity = 0
            yield Window(capacity, pieces)
        best_idx = bisect_left(windows, piece.length, key=_ROOM)
        capacity, pieces = (
            windows.pop(best_idx) if best_idx < len(windows) else (self.length, [])
        )
        pieces.append(piece)
        if capacity == piece.length:
            yield Window(0, pieces)
        else:
            insort(windows, Window(capacity - piece.length, pieces), key=_ROOM)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packer: Packer = Packer()
) -> DataFrame:
    """Tokenize documents and pack them into ``(sequence_id, ids, pieces)`` rows.

    Every input token appears exactly once. ``ids`` holds unpadded little-endian uint32 token ids.
    At most one sequence needs more than ``max_padding`` padding tokens. Sequence ids are unique
    but not consecutive, and which documents share a sequence depends on the input partitioning.

    Null or empty text is encoded as just the end token. Rows with a null or duplicate ``doc_id``
    are packed normally.
    """
    schema = from_arrow_schema(_PACKED).toDDL()
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    first_pass = partial(_pack_partition, vocabulary=vocabulary, packer=packer)
    packed = stage(map_batches(texts, first_pass, schema))
    closed_dfs = []
    for level in count(1):
        open_df = packed.where("is_open")
        if open_df.count() <= 1:
            break
        closed_dfs.append(packed.where(~F.col("is_open")))
        groups = open_df.withColumn("packer", F.floor(F.col("packer") / packer.fan_in))
        packed = stage(
            groups.groupBy("packer").applyInArrow(_make_merger(packer, level), schema)
        )
    return union_all([*closed_dfs, packed]).select("sequence_id", "ids", "pieces")


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Return one ``(sequence_id, doc_id, start, length, doc_tokens, offset, ids)`` per piece."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    byte_offset, n_bytes = (
        F.col(name).cast("int") * _ID_BYTES for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, n_bytes))


def padded(ids: Column, pad_id: int, length: int = Packer.length) -> Column:
    """Right-pad a sequence to ``length`` tokens, unless its length is already a power of two."""
    is_power_of_two = F.bit_count(F.octet_length(ids)) == 1
    padded_ids = F.rpad(
        ids, length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return F.when(is_power_of_two, ids).otherwise(padded_ids)


def _pack_partition(
    batches: Batches, vocabulary: Vocabulary, packer: Packer
) -> Batches:
    def tokenize() -> Iterator[Piece]:
        for block in split_text_blocks(batches):
            ids, bounds = vocabulary.encode(block["text"])
            for doc_id, (start, end) in zip(
                block["doc_id"].to_pylist(), pairwise(bounds.tolist())
            ):
                yield Piece(doc_id, 0, end - start, ids[start:end].tobytes())

    return _windows_to_batches(
        packer.pack(tokenize()), packer, 0, TaskContext.get().partitionId()
    )


def _make_merger(packer: Packer, level: int):
    def merge(open_windows: pa.Table) -> pa.Table:
        pieces = []
        for window in open_windows.sort_by("sequence_id").to_pylist():
            for doc_id, start, length, doc_tokens, offset in map(
                dict.values, window["pieces"]
            ):
                ids = window["ids"][offset * _ID_BYTES : (offset + length) * _ID_BYTES]
                pieces.append(Piece(doc_id, start, doc_tokens, ids))
        batches = _windows_to_batches(
            packer.merge(pieces), packer, level, open_windows["packer"][0].as_py()
        )
        return pa.Table.from_batches(batches, _PACKED)

    return merge


def _windows_to_batches(
    windows: Iterable[Window], packer: Packer, level: int, packer_id: int
) -> Batches:
    def to_row(sequence_id: int, window: Window) -> tuple:
        metadata, offset = [], 0
        for piece in window.pieces:
            metadata.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        ids = b"".join(piece.ids for piece in window.pieces)
        return sequence_id, ids, metadata, packer_id, window.room > packer.max_padding

    rows = map(
        to_row, count((level << _PACKER_BITS | packer_id) << _COUNTER_BITS), windows
    )
    while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_PACKED)
