from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

import pytest
import tiktoken

from graftwork.llm import byte_bpe, queries
from graftwork.llm.inputs import load_byte_ranks
from graftwork.llm.word_blocks import SPLIT_PATTERN, find_common_segments
from tests.llm.corpus import documents
from tests.support import to_multiset, rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("own", **options).encode_ordinary


def assert_encoding_matches_tiktoken(spark, texts, ranks):
    encoded = byte_bpe.encode(
        documents(spark, enumerate(texts)), ranks, block_bytes=5000
    )
    assert rows(encoded) == list(enumerate(map(make_tiktoken_encoder(ranks), texts)))


def test_round_trip_matches_tiktoken(spark, corpus):
    encode = make_tiktoken_encoder(load_byte_ranks())

    def build_expected_row(doc_id, text):
        joined_ids = ",".join(map(str, ids := encode(text)))
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in (joined_ids, text)),
        )

    result = queries.byte_bpe_round_trip(spark, corpus.folder).collect()
    assert to_multiset(result) == to_multiset(
        build_expected_row(*doc) for doc in corpus.docs
    )


def test_encodes_random_unicode_and_words_near_window_size(spark):
    rng = random.Random(0)
    alphabet = [*"aes' \n\t1.\x1c\x85\xa0\u1680\u2003\u3000\U0001f600"]
    alphabet += map(chr, range(0, 0x3100, 7))
    texts = [
        "".join(rng.choices(alphabet[:size], k=60)) for size in (9, 15, None) * 150
    ]
    lengths = (254, 255, 256, 257, 511, 512, 513, 20_000)
    texts += ["".join(rng.choices("theran", k=length)) for length in lengths]
    texts += [" " * 3000, "中" * 900, "=" * 100_000]
    assert_encoding_matches_tiktoken(spark, texts, load_byte_ranks())


def test_handles_merge_ranks_in_arbitrary_order(spark):
    rng = random.Random(1)
    tokens = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"abc", repeat=size)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + i for i, token in enumerate(rng.sample(tokens, 70))
    }
    texts = [
        "".join(rng.choices("abc", k=rng.choice([3, 4, 9, 700]))) for _ in range(200)
    ]
    assert_encoding_matches_tiktoken(spark, texts, ranks)


def test_handles_trailing_byte_that_changes_earlier_merges(spark):
    letters = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY"
    ranks = SINGLE_BYTE_RANKS | {
        letters[i : i + 2]: 400 - i for i in range(len(letters) - 1)
    }
    texts = [
        "Z" * prefix_length + letters.decode() for prefix_length in range(208, 216)
    ]
    assert_encoding_matches_tiktoken(spark, texts, ranks)


def test_selects_most_frequent_segments_within_byte_limit(spark):
    lines = [(f"{n} always" + " rarely" * (n < 2),) for n in range(8)]
    texts = spark.createDataFrame(lines, ["text"])
    for max_bytes, expected_count in ((1000, 2), (20, 1), (5, 0)):
        segments = find_common_segments(texts, block_bytes=1, most_bytes=max_bytes)
        assert rows(segments) == [(" always",), (" rarely",)][:expected_count]


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(spark):
    ids = [(0, [0xC3]), (1, []), (2, None), (3, [65, 999, -1, None])]
    df = spark.createDataFrame(ids, "n int, ids array<int>")
    decoded = [
        value
        for _, value in rows(df.select("n", byte_bpe.decode("ids", SINGLE_BYTE_RANKS)))
    ]
    assert decoded == [b"\xc3", b"", None, b"A" + "�".encode() * 3]


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="single byte"):
        byte_bpe.encode(documents(spark, []), {b"a": 0})
