from __future__ import annotations

from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh32_intdigest, xxh64_intdigest

from graftwork.llm import queries
from graftwork.llm.inputs import read_corpus_table
from graftwork.llm.sentence_spans import (
    SpanConfig,
    compute_span_hashes,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, rows


def reference_word_ranges(bounds, closing_bounds):
    """Return word ranges for the shortest span from each boundary and to each closing boundary."""

    def is_span(first, last):
        n_words = bounds[last] - bounds[first]
        return n_words >= 25 or (n_words >= 20 and last - first >= 3)

    ranges = set()
    for i, bound in enumerate(bounds):
        forward = (
            (bound, bounds[last]) for last in range(i, len(bounds)) if is_span(i, last)
        )
        backward = (
            (bounds[first], bound) for first in range(i, -1, -1) if is_span(first, i)
        )
        ranges |= {
            next(forward, None),
            next(backward, None) if bound in closing_bounds else None,
        }
    return ranges - {None}


def reference_spans(text):
    sentences = split_sentences(text)
    hashes = [xxh32_intdigest(word.encode()) for word in text.split()]
    bounds = list(
        accumulate((len(sentence.split()) for sentence in sentences), initial=0)
    )
    line_ends = [
        bound for bound, sentence in zip(bounds[1:], sentences) if "\n" in sentence
    ]
    spans = reference_word_ranges(bounds, {*line_ends, bounds[-1]})
    for start, stop in pairwise(bounds):
        if stop - start > 50:
            windows = (range(i, i + 13) for i in range(start, stop - 12))
            split_points = {
                min(window, key=hashes.__getitem__) + 1 for window in windows
            }
            spans |= reference_word_ranges(sorted({start, *split_points, stop}), {stop})
    return sorted(spans)


def reference_dedup(docs):
    """Deduplicate spans in document order and return each distinct document's remaining words."""

    def sort_key(doc):
        return doc[0] is None, doc[0], xxh64_intdigest(doc[1].encode(), 42) ^ 2**63

    seen, remaining_words = set(), {}
    for doc in sorted(set(docs), key=sort_key):
        words, removed_positions = doc[1].split(), set()
        for start, stop in reference_spans(doc[1]):
            span = tuple(words[start:stop])
            removed_positions.update(range(start, stop) if span in seen else ())
            seen.add(span)
        remaining_words[doc] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def test_remaining_words_match_brute_force(spark, corpus):
    remaining_words = reference_dedup(corpus.docs)
    expected = [
        (doc[0], remaining_words[doc], len(doc[1].split()) - len(remaining_words[doc]))
        for doc in corpus.docs
    ]
    result = queries.deduplicated_passages(spark, corpus.folder).collect()
    actual = [
        (row.doc_id, (row.text or "").split(), row.n_removed_words) for row in result
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_preserves_schema_and_passthrough_columns(spark, corpus):
    docs = read_corpus_table(spark, corpus.folder)
    result = remove_repeated_spans(docs, counts=False)
    assert result.dtypes == docs.dtypes
    passthrough_rows = [df.drop("text", "n_chars").collect() for df in (result, docs)]
    assert to_multiset(passthrough_rows[0]) == to_multiset(passthrough_rows[1])


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text(0, 6)
    prefix = generate_text(1, 2)
    suffix = generate_text(2, 2)
    texts = {
        1: passage,
        2: f"{prefix} {passage.replace(' ', '  ')}\n{suffix}",
        3: passage,
        4: "Yes. No. Maybe. " + generate_text(4),
        5: "Yes. No. Maybe. " + generate_text(5),
        6: f"{generate_text(6, 3)} {generate_text(6, 3)}",
        7: None,
    }
    result = remove_repeated_spans(documents(spark, reversed(texts.items())))
    expected = {**texts, 2: f"{prefix}\n{suffix}", 3: "", 6: generate_text(6, 3) + " "}
    assert dict(rows(result, "doc_id", "text")) == expected
    removed_counts = [
        count for _, count in rows(result, "doc_id", "n_removed_sentences")
    ]
    assert removed_counts == [0, 6, 6, 0, 0, 3, 0]
    for row in result.filter("text IS NOT NULL").collect():
        assert (
            row.n_chars == len(row.text) == len(texts[row.doc_id]) - row.n_removed_chars
        )


def test_removes_short_trailing_sentences_with_duplicate_paragraph(spark):
    paragraph = f"{generate_text(0, 4).replace('.', ',')} in short. Yes. No."
    texts = {
        1: f"{paragraph}\n{generate_text(1)}",
        2: f"{paragraph}\n{generate_text(2)}",
        3: paragraph,
    }
    result = remove_repeated_spans(documents(spark, texts.items()))
    assert dict(rows(result, "doc_id", "text")) == {
        1: texts[1],
        2: generate_text(2),
        3: "",
    }


def test_deduplicates_unpunctuated_passage_and_preserves_context(spark):
    passage, *contexts = (generate_text(seed, 12).replace(".", "") for seed in range(5))
    texts = {
        1: f"{contexts[0]} {passage} {contexts[1]}",
        2: f"{contexts[2]} and {passage} {contexts[3]}",
    }
    first, second = sorted(
        remove_repeated_spans(documents(spark, texts.items())).collect()
    )
    assert first.text == texts[1]
    assert second.text.startswith(f"{contexts[2]} and ") and second.text.endswith(
        f" {contexts[3]}"
    )
    assert second.n_removed_words > len(passage.split()) / 2


def words_strategy(min_words, max_words):
    return st.lists(
        st.text("abc", min_size=1, max_size=3), min_size=min_words, max_size=max_words
    )


@given(words_strategy(51, 51), st.lists(words_strategy(0, 30), min_size=4, max_size=4))
def test_unpunctuated_overlap_over_fifty_words_yields_common_span(passage, contexts):
    def span_hashes(prefix, suffix):
        spans = SpanConfig().spans([" ".join(prefix + passage + suffix)]).to_pylist()
        return {(span["hash"], span["proof"]) for span in spans}

    assert span_hashes(*contexts[:2]) & span_hashes(*contexts[2:])


def texts_strategy():
    word_lists = st.one_of(
        words_strategy(1, 9), words_strategy(18, 27), words_strategy(49, 70)
    )
    sentence = st.tuples(
        word_lists.map(" ".join), st.sampled_from([". ", "!\t", "\n", ".\n\n"])
    )
    text = st.lists(sentence.map("".join), max_size=6).map("".join)
    return st.lists(
        st.tuples(st.sampled_from(["", " \n"]), text).map("".join), max_size=4
    )


@given(texts_strategy())
def test_batch_spans_match_per_text_reference(texts):
    actual = SpanConfig().spans(texts).to_pylist()
    expected = [
        (row, *span) for row, text in enumerate(texts) for span in reference_spans(text)
    ]
    assert (
        sorted((span["row"], span["start"], span["stop"]) for span in actual)
        == expected
    )


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_result_is_independent_of_arrow_batch_size(spark, configure, block_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_rows)})
    ids = [9, None, 4, 4, 7, None, 2, 11, 5, 3]
    docs = [
        (doc_id, f"{generate_text(i % 3, 4)} {generate_text(10 + i, 3)}")
        for i, doc_id in enumerate(ids)
    ] * 2
    remaining_words = reference_dedup(docs)
    result = remove_repeated_spans(documents(spark, docs).coalesce(1)).collect()
    expected = [(doc[0], remaining_words[doc]) for doc in docs]
    assert to_multiset((row.doc_id, row.text.split()) for row in result) == to_multiset(
        expected
    )


def test_merges_duplicates_within_batch_into_one_range_per_text(spark):
    docs = [(0, "spam " * 100_000), *((n, generate_text(1, 6)) for n in range(1, 200))]
    spans = compute_span_hashes(documents(spark, docs).coalesce(1))
    # Document 0 has 13 distinct spans: the full text, plus 25- to 36-word spans ending with
    # its final 12-word chunk.
    assert rows(spans.filter("hash IS NOT NULL").groupBy("key.doc_id").count()) == [
        (0, 13),
        (1, 4),
    ]
    duplicate_ranges = rows(spans.filter("hash IS NULL"), "key.doc_id", "start", "stop")
    assert duplicate_ranges == [(0, 1, 100_000), *((n, 0, 54) for n in range(2, 200))]


def test_keeps_one_copy_of_passage_shared_by_all_documents(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 3)} {generate_text(0, 6)}") for n in range(1, 600)],
    )
    result = remove_repeated_spans(docs)
    assert rows(result.filter("n_removed_sentences != 6"), "doc_id") == [(1,)]


@pytest.mark.parametrize(
    "sentences",
    [
        [],
        [
            "\n  Indented. ",
            "Version 1.5 of example.org works!? ",
            '"Quoted."\n\n',
            "No stop",
        ],
        ["A line\n", "第一句。", "第二句！ ", "Well... ", "done."],
    ],
)
def test_sentence_boundaries(sentences):
    assert split_sentences("".join(sentences)) == sentences


def test_rejects_invalid_span_config():
    with pytest.raises(ValueError):
        SpanConfig(min_words=30, enough_words=20)
