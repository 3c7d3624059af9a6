from __future__ import annotations

import os
from itertools import accumulate, chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from graftwork.llm import perfect_hash, queries, tokenizing
from graftwork.llm.token_files import TokenStore
from graftwork.llm.token_store import fetch_documents, write_token_store
from graftwork.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    documents,
    decode_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_multiset, rows


def test_round_trip_matches_reference_tokenizer(spark, corpus, tokenize):
    sorted_docs = sorted(
        corpus.docs, key=lambda doc: (doc[0] is not None, doc[0] or 0, doc[1])
    )
    encoded = [np.array(tokenize(text), "<u4") for _, text in sorted_docs]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(
        (doc[0] for doc in sorted_docs), offsets, map(len, encoded), map(crc32, encoded)
    )
    assert to_multiset(
        queries.token_store_round_trip(spark, corpus.folder).collect()
    ) == to_multiset(expected)


def test_multiple_shards_and_index_partitions(
    spark, configure, tmp_path, vocabulary, tokenize
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = {7 * n - 100: generate_text(n, n % 5) for n in range(300)}
    store_path = tmp_path / "a store"
    write_token_store(
        documents(spark, reversed(texts.items())), store_path, vocabulary, 900, 40
    )
    store = TokenStore.open(str(store_path))
    assert (store.id_bytes, store.index_parts, store.n_documents) == (2, 8, 300)

    files = pq.read_table(store_path / "order").sort_by("start")["file"].to_pylist()
    stored_ids = np.concatenate(
        [np.fromfile(store_path / file, "<u2") for file in files]
    )
    assert len(files) > 8
    assert stored_ids.tolist() == list(
        chain.from_iterable(map(tokenize, texts.values()))
    )

    assert all(
        store.get(doc_id).tolist() == tokenize(text) for doc_id, text in texts.items()
    )
    assert all(
        store.get(doc_id + 1) is None and store.get(doc_id, 1) is None
        for doc_id in texts
    )
    keys = spark.createDataFrame([(-93,), (-93,), (1986,), (0,), (None,)], "doc_id int")
    fetched = [
        (doc_id, decode_token_ids(ids))
        for doc_id, ids in rows(fetch_documents(store, keys), "doc_id", "ids")
    ]
    assert fetched == [(doc_id, tokenize(texts[doc_id])) for doc_id in (-93, -93, 1986)]


def test_supports_null_and_duplicate_doc_ids_and_32_bit_tokens(
    spark, tmp_path, vocabulary, tokenize
):
    docs = documents(spark, [(1, "b"), (1, "a"), (None, "c")])
    store = write_token_store(
        docs, tmp_path / "new", Vocabulary(vocabulary.definition, 70_000)
    )
    assert store.id_bytes == 4
    for key, text in (((1, 0), "a"), ((1, 1), "b"), ((None, 0), "c")):
        assert store.get(*key).tolist() == [*tokenize(text)[:-1], 70_000]


def test_rejects_overwrite_and_detects_truncated_shard(spark, tmp_path, vocabulary):
    docs = documents(spark, [(1, generate_text(1))])
    store = write_token_store(docs, tmp_path / "new", vocabulary)
    with pytest.raises(FileExistsError):
        write_token_store(docs, tmp_path / "new", vocabulary)
    (shard,) = (tmp_path / "new" / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(ValueError):
        store.get(1)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 50_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[-1, 0] = keys[0, 0]
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, n_keys)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, file):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 5000)
    vocabulary = Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], file), end_id=0)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for text in [text or "" for _, text in make_edge_case_documents()] * 2:
        ids, offsets = vocabulary.encode(pa.array(["skipped", text, text])[1:])
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert ids.tolist() == expected * 2
        assert offsets.tolist() == [0, len(expected), 2 * len(expected)]
