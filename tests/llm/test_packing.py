from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graftwork.llm import packing, queries
from graftwork.llm.inputs import read_corpus_table
from graftwork.llm.packing import Packer, Piece
from tests.llm.corpus import documents, decode_token_ids, generate_text
from tests.support import rows


def assert_packed(pieces, docs, tokenize, packer=Packer()):
    """Assert that each token is packed exactly once, within the length and padding limits."""
    expected = Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in ((doc_id, tokenize(text)) for doc_id, text in docs)
        for pos, token in enumerate(ids)
    )
    actual, seq_lengths = Counter(), defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = decode_token_ids(piece.ids)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
        assert (piece.offset, piece.length) == (
            seq_lengths[piece.sequence_id],
            len(ids),
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert max(seq_lengths.values(), default=0) <= packer.length
    assert (
        sum(size < packer.length - packer.max_padding for size in seq_lengths.values())
        <= 1
    )


def make_pieces(lengths):
    return [Piece(n, 0, length, bytes(4 * length)) for n, length in enumerate(lengths)]


def test_packs_each_token_exactly_once(spark, corpus, vocabulary, tokenize):
    sequences = packing.pack_documents(
        read_corpus_table(spark, corpus.folder), vocabulary
    )
    assert_packed(packing.packed_pieces(sequences).collect(), corpus.docs, tokenize)


def test_layout_checksums_match_reference_tokenizer(spark, data_root, tokenize):
    folder = data_root / "sf0.001"
    texts = dict(rows(read_corpus_table(spark, folder), "doc_id", "text"))
    for piece in queries.packing_layout(spark, folder).collect():
        ids = np.array(tokenize(texts[piece.doc_id]), "<u4")
        assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length])


def test_merges_partial_sequences_across_partitions_in_multiple_levels(
    spark, vocabulary, tokenize
):
    docs = [(n, generate_text(n, n % 7)) for n in range(300)]
    packer = Packer(length=100, open_windows=4, max_padding=2, fan_in=2)
    sequences = packing.pack_documents(
        documents(spark, docs).repartition(8), vocabulary, packer
    )
    assert_packed(packing.packed_pieces(sequences).collect(), docs, tokenize, packer)


def test_packer_uses_best_fit_and_emits_fullest_window():
    windows = Packer(10, open_windows=2, max_padding=9).pack(
        make_pieces([5, 7, 2, 6, 4, 23])
    )
    piece_lengths = [[piece.length for piece in window.pieces] for window in windows]
    assert piece_lengths == [[7, 2], [6, 4], [10], [10], [5, 3]]


def test_packer_fills_underfull_window_before_emitting():
    windows = Packer(10, open_windows=2, max_padding=1).pack(make_pieces([6, 7, 5]))
    layout = [
        [(piece.doc_id, piece.start) for piece in window.pieces] for window in windows
    ]
    assert layout == [[(1, 0), (2, 0)], [(0, 0), (2, 3)]]


@given(st.lists(st.integers(1, 70), max_size=80), st.integers(1, 5), st.integers(0, 31))
def test_packer_buffer_is_bounded_by_open_windows(lengths, open_windows, max_padding):
    buffered_tokens = 0

    def stream_pieces():
        nonlocal buffered_tokens
        for piece in make_pieces(lengths):
            assert buffered_tokens <= open_windows * 32
            buffered_tokens += piece.length
            yield piece

    for window in Packer(32, open_windows, max_padding).pack(stream_pieces()):
        assert sum(piece.length for piece in window.pieces) == 32 - window.room
        assert window.room >= 0 and all(piece.length for piece in window.pieces)
        buffered_tokens -= 32 - window.room
    assert buffered_tokens == 0


def test_padding_stops_at_a_power_of_two(spark):
    lengths = [3, 4, 7, 8]
    df = spark.createDataFrame(
        [(n, np.ones(n, "<u4").tobytes()) for n in lengths], ["n", "ids"]
    )
    padded = rows(df.select("n", packing.padded(F.col("ids"), 300, length=8)))
    expected = [[1] * 3 + [300] * 5, [1] * 4, [1] * 7 + [300], [1] * 8]
    assert [decode_token_ids(ids) for _, ids in padded] == expected


def test_rejects_invalid_packer_config():
    with pytest.raises(ValueError):
        Packer(fan_in=1)
