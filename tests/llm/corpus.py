"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import numpy as np

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "Rank",
        "record",
        "cuts",
        "cut",
        "edited",
        "node",
        "first",
        "hash",
        "start",
        "ids",
    ),
    *(
        "kept",
        "secrets",
        "n_words",
        "label",
        "features",
        "host",
        "copy",
        "run",
        "has.dot",
    ),
)


def generate_text(seed: int, sentences: int = 12) -> str:
    """Generate sentences of random words. Different seeds produce distinct sentences."""
    rng = random.Random(seed)

    def generate_sentence() -> str:
        words = (
            "".join(rng.choices("aeioulnrstm", k=rng.randint(3, 8))) for _ in range(9)
        )
        return " ".join(words).capitalize() + "."

    return " ".join(generate_sentence() for _ in range(sentences))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null and duplicate IDs and texts, varied whitespace and long texts."""
    return [
        (None, generate_text(1)),
        (None, None),
        (-5, ""),
        (0, " \t\r\n\x0b\x0c"),
        (1, "One"),
        (2, "two  WORDS"),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (3, generate_text(4)),
        (4, None),
        (5, "Ünï İx ΣΑΣ é ́ \U0001f600\U0001f600 中文。 a b c\x85d \x1c\x1f \x00 K"),
        (6, "it's   they'LL 1234 \n\n  x <|endoftext|> end  "),
        (7, generate_text(7, sentences=4000)),
        (8, "spam " * 3000),
        (9, "a" * 5000),
        (1 << 62, generate_text(1)),
    ]


def documents(spark, docs):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in docs
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def decode_token_ids(payload: bytes) -> list[int]:
    return np.frombuffer(payload, "<u4").tolist()


def min_id_per_component(ids: list, edges) -> list:
    """Return the minimum non-null ID in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
