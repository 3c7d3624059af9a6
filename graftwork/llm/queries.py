"""Predefined corpus queries, each applying one operator to a full table in a dataset folder.

Large or sensitive operator outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwork.functions.staging import new_scratch_dir
from graftwork.llm import (
    byte_bpe,
    embedding_dedup,
    licenses,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    sentence_spans,
    simhash,
    token_store,
)
from graftwork.llm.inputs import (
    load_byte_ranks,
    read_corpus_table,
    load_word_vocabulary,
)
from graftwork.llm.tokenizing import ID_TYPE
from graftwork.sources.storage import StoragePath


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (links of up to 3 bits)."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, folder), 3, 3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and add per-document removal counts."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    return sentence_spans.remove_repeated_spans(docs)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's declared licences, with their restrictiveness as ``score``."""
    base_notices = F.filter("notices", lambda notice: notice["is_base"])

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    return licenses.scan_licenses(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.col("restriction").alias("score"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    ranks = load_byte_ranks(tokenizer_folder)
    ids_json = F.to_json("ids").cast("binary")
    ids_csv = F.substring(ids_json, F.lit(2), F.octet_length(ids_json) - 2)
    return byte_bpe.encode(read_corpus_table(spark, folder), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each document is good, training on the ``labels`` table.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path
    within that host.
    """
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    scores = quality_model.classify_quality(
        docs, labels, F.col("source"), F.col("lang")
    )
    return scores.select(
        "doc_id", "score", "kept", "evidence", "host_prior", "path_prior"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links (same label, cosine similarity >= 0.93) and its group."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(vectors, threshold=0.93)


def token_store_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Store all documents as token ids in the scratch folder, then fetch each by its key."""
    location = new_scratch_dir(spark, "tokens")
    docs = read_corpus_table(spark, folder)
    vocabulary = load_word_vocabulary(tokenizer_folder)
    store = token_store.write_token_store(docs, location, vocabulary)
    StoragePath(spark, location).remove_at_exit()
    return token_store.fetch_documents(
        store, token_store.read_stored_keys(spark, store)
    ).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document as ``kind:start:end`` spans of the full matches."""
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_span(secret: Column) -> Column:
        return F.concat_ws(":", secret["kind"], secret["start"], secret["end"])

    def format_spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, format_span), ",")

    return secret_scan.scan_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic counts, a too-short-or-repetitive flag, and ``kept``."""
    docs = read_corpus_table(spark, folder)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    results = quality_rules.apply_quality_rules(
        docs, quality_rules.plan_cascade(docs), metric_names
    )
    return results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def packing_layout(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, folder)
    vocabulary = load_word_vocabulary(tokenizer_folder)
    return pieces_with_checksums(packing.pack_documents(docs, vocabulary)).drop("ids")


def pieces_with_checksums(sequences: DataFrame) -> DataFrame:
    """Return each piece of the packed sequences with its token ids and their CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.packed_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
