from __future__ import annotations

from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from graftwork.llm.inputs import END_ID, load_word_vocabulary
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
)
from tests.support import make_arrow_table


class Corpus(NamedTuple):
    folder: str
    docs: list[tuple[int | None, str]]


@pytest.fixture(scope="session", params=["sf0.001", "odd", "empty"])
def corpus(request, data_root, tmp_path_factory) -> Corpus:
    """Return a directory with ``documents`` and ``labels`` tables, and its (doc_id, text) pairs.

    Null texts are replaced with empty strings in the returned pairs.
    """
    folder = data_root / request.param
    if request.param != "sf0.001":
        folder = tmp_path_factory.mktemp(request.param)
        docs = make_edge_case_documents() if request.param == "odd" else []
        table = make_arrow_table(
            DOCUMENTS_SCHEMA, [(*doc, None, None, None) for doc in docs]
        )
        for name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(name, table["lang"].fill_null("mine"))
        pq.write_table(table, folder / "documents.parquet")
        labels = [(3, 1), (3, 1), (7, 1), (8, 0), (9, None), (None, 0)] if docs else []
        pq.write_table(
            make_arrow_table("doc_id bigint, quality int", labels),
            folder / "labels.parquet",
        )
    rows = pq.read_table(folder / "documents.parquet").to_pylist()
    return Corpus(str(folder), [(row["doc_id"], row["text"] or "") for row in rows])


@pytest.fixture(scope="session")
def vocabulary():
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def tokenize(vocabulary):
    """Return a reference encoder that runs ``tokenizers`` on the full text and appends ``END_ID``."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
