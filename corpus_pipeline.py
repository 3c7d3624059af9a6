"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the ``documents`` schema. Usage::

    python corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from graftwork import build_session
from graftwork.functions.staging import stage
from graftwork.llm import packing, quality_rules, secret_scan, sentence_spans, simhash
from graftwork.llm.inputs import read_corpus_table, load_word_vocabulary
from graftwork.llm.queries import pieces_with_checksums


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts fail the word count rule."""
    return quality_rules.drop_rejected(docs, quality_rules.plan_cascade(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each group of near or exact duplicates, or texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages. Documents that become empty are kept."""
    return sentence_spans.remove_repeated_spans(docs, counts=False)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Null texts stay null."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning pieces with token ids and positions."""
    return pieces_with_checksums(packing.pack_documents(docs, load_word_vocabulary()))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
