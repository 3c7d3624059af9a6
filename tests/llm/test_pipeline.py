from __future__ import annotations

import corpus_pipeline
from graftwork.functions.staging import stage
from graftwork.llm.inputs import read_corpus_table
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import assert_packed
from tests.support import rows


def test_pipeline_applies_all_stages(spark, tmp_path, tokenize):
    long_text = generate_text(1, 300)
    passage = generate_text(2, 7)
    # The password is a dummy test value.
    texts = {
        1: long_text,
        2: long_text,
        3: long_text + " Coda.",
        4: "spam " * 200,
        5: None,
        6: f"{generate_text(6)} {passage}",
        7: f"{passage} {generate_text(7)}",
        8: f"{generate_text(8)} password=madeup123",
    }
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {
        1: long_text,
        6: texts[6],
        7: generate_text(7),
        8: f"{generate_text(8)} password=[REDACTED]",
    }
    assert_packed(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), expected.items(), tokenize
    )


def test_cleaning_stages_preserve_schema(spark, corpus, tokenize):
    docs = input_docs = read_corpus_table(spark, corpus.folder)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, transform in cleaning_stages:
        docs = stage(transform(spark, docs, corpus.folder))
        assert docs.dtypes == input_docs.dtypes
    pieces = pack(spark, docs, corpus.folder).collect()
    assert_packed(pieces, rows(docs, "doc_id", "text"), tokenize)
