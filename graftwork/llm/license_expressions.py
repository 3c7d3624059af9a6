"""Evaluate SPDX license expressions such as ``MIT OR (GPL-2.0-only WITH Linux-syscall-note)``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# License families by restriction score, from public domain (0.05) to no reuse allowed (1).
RESTRICTIONS = {
    0.05: ("0bsd", "cc0", "public-domain", "unlicense"),
    0.1: ("apache", "bsd", "bsl", "isc", "mit", "psf", "python", "zlib"),
    0.2: ("artistic", "cc-by"),
    0.4: ("cddl", "epl", "lgpl", "mpl"),
    0.5: ("cc-by-sa", "gfdl", "odbl"),
    0.6: ("eupl", "gpl"),
    0.7: ("agpl", "sspl"),
    0.8: ("busl", "cc-by-nd"),
    0.9: ("cc-by-nc",),
    1.0: ("all-rights-reserved",),
}
UNKNOWN_RESTRICTION = 0.8

# A WITH exception only grants additional permissions, so it lowers the restriction score.
_EXCEPTION_FACTOR = 0.75

_FAMILIES = {
    family: score for score, families in RESTRICTIONS.items() for family in families
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)")
_VERSION_RANGE = re.compile(r"(\.0)?(-only|-or-later|\+)?$")
_COMMONS_VERSION = re.compile(r"^(cc0|cc-by[a-z-]*)-\d.*")


class LicenseTerms(NamedTuple):
    """An expression's license labels and the restriction score of its most permissive option."""

    labels: frozenset[str]
    restriction: float


def evaluate(text: str, start: int = 0) -> LicenseTerms | None:
    """Evaluate the license expression at offset ``start``, returning None if it is malformed.

    Parsing stops at the end of the line or at the first token that cannot continue the expression.
    It is case-insensitive, and precedence from highest to lowest is ``WITH``, ``AND``, ``OR``.
    ``OR`` takes the lower restriction score of its operands, and ``AND`` takes the higher.
    """
    stack: list[LicenseTerms] = []
    for token in _to_postfix(_tokens(text, start)):
        if token not in _PRECEDENCE:
            label = normalize_spdx_id(token)
            stack.append(LicenseTerms(frozenset([label]), get_restriction_score(label)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                LicenseTerms(left.labels, left.restriction * _EXCEPTION_FACTOR)
            )
        else:
            restriction = (min if token == "or" else max)(
                left.restriction, right.restriction
            )
            stack.append(LicenseTerms(left.labels | right.labels, restriction))
    return stack[0] if stack else None


def normalize_spdx_id(identifier: str) -> str:
    """Normalize an SPDX identifier to a short label, e.g. ``GPL-3.0-or-later`` to ``gpl-3``."""
    return _COMMONS_VERSION.sub(
        r"\1", _VERSION_RANGE.sub("", identifier.lower(), count=1)
    )


def get_restriction_score(label: str) -> float:
    """Look up a label's restriction score by longest-prefix match on known license families."""
    while label and label not in _FAMILIES:
        label = label.rpartition("-")[0]
    return _FAMILIES.get(label, UNKNOWN_RESTRICTION)


def _tokens(text: str, pos: int) -> Iterator[str]:
    while match := _TOKEN.match(text, pos):
        yield match[1].lower()
        pos = match.end()


def _to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix (shunting-yard). Return an empty list if malformed."""
    output = []
    operators = []
    depth = 0
    expect_operand = True
    for token in tokens:
        if expect_operand:
            if token == "(":
                operators.append(token)
                depth += 1
            elif token == ")" or token in _PRECEDENCE:
                return []
            else:
                output.append(token)
                expect_operand = False
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expect_operand = True
        elif token == ")" and depth:
            output.extend(iter(operators.pop, "("))
            depth -= 1
        else:
            break
    return [] if expect_operand or depth else output + operators[::-1]
