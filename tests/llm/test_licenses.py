from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graftwork.llm import queries
from graftwork.llm.license_expressions import evaluate
from graftwork.llm.licenses import BASE_NOTICES, LicenseScanner
from tests.support import to_multiset

SCANNER = LicenseScanner()


def reference_base_notice_scan(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_NOTICES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def test_report_matches_brute_force(spark, corpus):
    def build_expected_row(doc_id, text):
        n_words, matches = reference_base_notice_scan(text)
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        return (
            doc_id,
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )

    report = queries.license_report(spark, corpus.folder).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        build_expected_row(*doc) for doc in corpus.docs
    )
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else (row.score == 0)


FRAGMENTS = [
    *(
        "under the",
        "MIT",
        "License",
        "Apache License, Version 2.0",
        "CC",
        "CC-BY-NC",
        "by",
        "nc",
    ),
    *(
        "sa",
        "é",
        " ",
        " ",
        "\n",
        "_",
        "SPDX-License-Identifier:",
        "(",
        ")",
        " OR ",
        " with ",
    ),
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30), st.sampled_from(["", " "]))
def test_detects_base_notices_in_any_context(fragments, separator):
    n_words, notices, _ = SCANNER.scan(separator.join(fragments))
    base_notices = [(start, label) for start, label, is_base in notices if is_base]
    assert (n_words, base_notices) == reference_base_notice_scan(
        separator.join(fragments)
    )


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        ("Under the GNU General Public License, version 3.", ["gpl-3"], 0.6),
        ("CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"], 0.9),
        ("MIT License. All rights reserved.", ["mit", "all-rights-reserved"], 1.0),
        ("é /* SPDX-License-Identifier: GPL-2.0-only OR MIT */", ["gpl-2", "mit"], 0.1),
        (
            "SPDX-License-Identifier: ISC\nspdx-license-identifier: MPL-2.0",
            ["isc", "mpl-2"],
            0.4,
        ),
        ("SPDX-License-Identifier: (MIT", ["malformed-tag"], 0.8),
        ("Each file needs an SPDX license identifier at its top.", [], 0),
        ("Submit licenses to the permit license office.", [], 0),
    ],
)
def test_scans_notices_and_spdx_tags(text, labels, restriction):
    _, notices, actual_restriction = SCANNER.scan(text)
    assert ([label for _, label, _ in notices], actual_restriction) == (
        labels,
        restriction,
    )


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("MIT OR GPL-3.0 AND AGPL-3.0", 0.1),
        ("(MIT OR GPL-3.0) AND AGPL-3.0", 0.7),
        ("AGPL-3.0 and GPL-2.0+ or MPL-2.0", 0.4),
        ("MPL-2.0 AND GPL-2.0 WITH Classpath-exception-2.0", 0.45),
        ("GPL-2.0 AND MIT WITH Some-exception", 0.6),
        ("GPL-3.0\nOR MIT", 0.6),
        ("CC-BY-NC-4.0 see the site", 0.9),
        ("LicenseRef-Own", 0.8),
        pytest.param("(" * 50_000 + "MIT" + ")" * 50_000, 0.1, id="deeply nested"),
    ],
)
def test_evaluates_spdx_expressions(expression, restriction):
    assert evaluate(expression).restriction == pytest.approx(restriction)


@pytest.mark.parametrize(
    "expression", ["", "OR MIT", "MIT AND", "(MIT OR ISC", "()", "A AND OR B"]
)
def test_malformed_expressions_return_none(expression):
    assert evaluate(expression) is None
