"""Column expressions for text and arrays of lines."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from graftwork.functions.patterns import SEPARATOR_CONTROLS, UNICODE_LINE_BREAK


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def split_lines(text: Column) -> Column:
    """Split text on any line break. A trailing break produces an empty last element."""
    # Separator control characters are rare, and splitting is three times as fast without them.
    has_controls = any_of(text.contains(control) for control in SEPARATOR_CONTROLS)
    split_with_controls = F.split(text, f"{UNICODE_LINE_BREAK}|[{SEPARATOR_CONTROLS}]")
    return F.when(has_controls, split_with_controls).otherwise(
        F.split(text, UNICODE_LINE_BREAK)
    )


def capture(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if it is unmatched or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def matches_glob(path: Column, glob: str) -> Column:
    """Check whether the full path matches a glob in which ``*`` and ``?`` also match ``/``.

    Uses LIKE so that exact names and simple prefixes are pushed down to the Parquet scan.
    """
    escaped = re.sub(r"([\\%_])", r"\\\1", glob)
    return path.like(escaped.replace("*", "%").replace("?", "_"))


def find_line_numbers(
    lines: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices of the lines that satisfy ``predicate(line, index)``."""
    return F.array_compact(
        F.transform(lines, lambda line, idx: F.when(predicate(line, idx), idx))
    )


def split_sections(
    lines: Column, is_header: Callable[[Column, Column], Column]
) -> Column:
    """Split lines into sections starting at each ``is_header(line, index)``; drop the preamble."""
    starts = find_line_numbers(lines, is_header)
    num_lines = F.size(lines)

    def slice_section(start: Column, stop: Column) -> Column:
        return F.slice(lines, start + 1, F.coalesce(stop, num_lines) - start)

    return F.zip_with(starts, F.slice(starts, 2, num_lines), slice_section)


def spans(starts: Column, end: Column, label_fn: Callable[[Column], Column]) -> Column:
    """Split ``[starts[0], end)`` at each start into an array of ``(start, stop, label)``."""
    return F.transform(
        starts,
        lambda start, idx: F.struct(
            start.alias("start"),
            F.coalesce(F.get(starts, idx + 1), end).alias("stop"),
            label_fn(start).alias("label"),
        ),
    )


def label_lines(lines: Column, line_spans: Column) -> Column:
    """Return the lines in non-empty spans as an array of ``(line_no, line, is_head, label)``.

    Each header's label is propagated to its lines in linear time within the document's row,
    whereas a window function would shuffle and sort every line.
    """

    def expand_span(span: Column) -> Column:
        return F.transform(
            F.sequence(span["start"], span["stop"] - 1),
            lambda idx: F.struct(
                idx.cast("bigint").alias("line_no"),
                lines[idx].alias("line"),
                (idx == span["start"]).alias("is_head"),
                span["label"].alias("label"),
            ),
        )

    return F.flatten(F.transform(line_spans, expand_span))
