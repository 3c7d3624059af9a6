"""Load the input tables and vocabulary files used by the built-in corpus queries."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from graftwork.llm.byte_bpe import Ranks, read_ranks
from graftwork.llm.tokenizing import Vocabulary
from graftwork.sources.storage import escape_glob, strict_reader

END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<table>.parquet``.

    Downstream operators are CPU-intensive, so small tables are repartitioned to use all cores.
    """
    df = strict_reader(spark).parquet(escape_glob(f"{data_dir}/{table}.parquet"))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercasing word-level BPE vocabulary used to store and pack documents."""
    return Vocabulary.read(
        _resolve_tokenizer_dir(tokenizer_dir) / "word_bpe_49k.json", END_ID
    )


def load_byte_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the merge ranks of the multilingual byte-level BPE tokenizer."""
    return read_ranks(
        _resolve_tokenizer_dir(tokenizer_dir) / "byte_bpe_multi_50k.tiktoken"
    )


def _resolve_tokenizer_dir(tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return Path(tokenizer_dir)
