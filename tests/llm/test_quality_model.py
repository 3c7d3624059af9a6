from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from graftwork.llm import queries
from graftwork.llm.inputs import read_corpus_table
from graftwork.llm.quality_model import classify_quality, extract_host_and_path
from tests.llm.corpus import generate_text
from tests.support import to_multiset, rows


def classify_pages(spark, pages):
    """Classify ``(url, label)`` pages with identical text to isolate the effect of the site."""
    docs = [(n, "Always the same words.", url) for n, (url, _) in enumerate(pages)]
    labels = [(n, label) for n, (_, label) in enumerate(pages)]
    scored = classify_quality(
        spark.createDataFrame(docs, "doc_id bigint, text string, url string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
        *extract_host_and_path("url"),
    )
    return scored.orderBy("doc_id").collect()


def test_assigns_probability_to_every_row(spark, corpus):
    scored = queries.quality_scores(spark, corpus.folder).collect()
    assert to_multiset(row.doc_id for row in scored) == to_multiset(
        doc_id for doc_id, _ in corpus.docs
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scored)
    blank_doc_ids = [
        doc_id for doc_id, text in corpus.docs if not text.encode().split()
    ]
    assert to_multiset(row.doc_id for row in scored if row.score == 0) == to_multiset(
        blank_doc_ids
    )


@pytest.mark.parametrize("max_training_rows", [150, 50_000])
def test_held_out_accuracy(spark, data_root, max_training_rows):
    folder = data_root / "sf0.01"
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    site_columns = F.col("source"), F.col("lang")
    scored = classify_quality(
        docs, labels.filter(~is_held_out), *site_columns, max_training_rows
    )
    predictions = rows(
        scored.join(labels.filter(is_held_out), "doc_id"), "kept", "quality"
    )
    assert sum(predicted == label for predicted, label in predictions) >= 0.97 * len(
        predictions
    )


def test_site_priors_follow_large_sites_and_shrink_sparse_sites(spark):
    site_labels = {"good.org/a": [1] * 40, "bad.org/a": [0] * 40, "small.org/a": [0]}
    site_labels |= {"mixed.org/docs": [1] * 20, "mixed.org/tags": [0] * 20}
    eval_sites = [*site_labels, "good.org/new", "unseen.org/a"]
    pages = [(f"https://www.{site}/page", None) for site in eval_sites] + [
        (None, None),
        ("::", None),
    ]
    pages += [
        (f"http://{site}/x", label)
        for site, labels in site_labels.items()
        for label in labels
    ]
    good, bad, small, docs, tags, new_path, *unknown = (
        row.score for row in classify_pages(spark, pages)[:9]
    )
    assert unknown == pytest.approx([0.5] * 3, abs=0.02)
    assert bad < 0.05 < 0.2 < small < 0.45
    assert tags < 0.1 < 0.9 < docs
    assert 0.9 < new_path < good


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    rng = random.Random(0)
    pages = [
        (f"http://site{n % 100}.org/a/b", int(rng.random() < 0.7)) for n in range(1000)
    ]
    assert all(abs(row.path_prior - 0.7) < 0.1 for row in classify_pages(spark, pages))


def test_document_label_does_not_leak_into_own_score(spark):
    pages = [("http://lone1.org/", 1), ("http://lone2.org/", 0)]
    pages += [
        (f"http://site{label}.org/", label) for label in (0, 1) for _ in range(20)
    ]
    first, second = classify_pages(spark, pages)[:2]
    assert first.score == pytest.approx(second.score)


def test_scores_are_neutral_without_labels(spark):
    docs = spark.createDataFrame(
        [(1, generate_text(1)), (2, "x")], "doc_id bigint, text string"
    )
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    scored = classify_quality(docs, labels, F.lit("host"), F.lit("path"))
    assert rows(scored, "evidence", "score") == [(0.0, 0.5)] * 2
