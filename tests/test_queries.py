"""Check catalog queries against DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from graftwork.queries.catalog import discover_queries
from graftwork.queries.statements import load_statements
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    get_physical_plan,
    record_plans,
    run_duckdb_query,
    write_tables,
)

QUERIES = discover_queries()
STATEMENTS = load_statements()

LABEL_QUERIES = {
    "predict_subsystem": "subsystem_labels",
    "predict_security_fix": "security_labels",
    "predict_refusal": "refusal_labels",
}
LISTING_QUERIES = [
    "todo_overview",
    "sorted_fix_ledger",
    "sorted_cve_ledger",
    "cve_worklist",
]


@dataclass
class QueryResult:
    columns: list[str]
    rows: list
    plan: str


class QueryRunner:
    """Run all queries against one data folder. The queries are small, so they run concurrently."""

    def __init__(self, spark, folder, pool, monkeypatch):
        def execute_query(query):
            result = query(spark, folder)
            rows = result.collect()
            return QueryResult(result.columns, rows, get_physical_plan(result))

        self.folder = folder
        self.written_plans = record_plans(monkeypatch)
        self.started = {
            name: pool.submit(execute_query, QUERIES[name]) for name in sorted(QUERIES)
        }

    def actual(self, name) -> QueryResult:
        return self.started[name].result()

    def stated(self, name) -> list[tuple]:
        return run_duckdb_query(self.folder, STATEMENTS[name])[1]


@pytest.fixture(scope="module", params=["sf0.001", "awkward", "empty"])
def run(request, spark, data_root, tmp_path_factory):
    generated_datasets = {
        "awkward": generate_edge_case_tables(1),
        "empty": dict.fromkeys(generate_edge_case_tables(1), []),
    }
    if request.param in generated_datasets:
        folder = write_tables(
            tmp_path_factory.mktemp(request.param), generated_datasets[request.param]
        )
    else:
        folder = str(data_root / request.param)
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield QueryRunner(spark, folder, pool, monkeypatch)
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_reference_sql(run, name):
    columns, expected = run_duckdb_query(run.folder, STATEMENTS[name])
    assert run.actual(name).columns == columns
    assert to_multiset(run.actual(name).rows) == to_multiset(expected)


def test_queries_without_reference_sql_have_dedicated_tests():
    assert QUERIES.keys() - STATEMENTS.keys() == {
        "approx_reported_commits",
        "approx_time_to_close",
        "described_release_names",
        "stream_prune_ledger",
        *LABEL_QUERIES,
    }


def test_approx_commit_counts_are_within_five_percent(run):
    exact = {row[:2]: row[2:] for row in run.stated("exact_reported_commits")}
    estimates = run.actual("approx_reported_commits").rows
    assert len(estimates) == len(exact)
    for row in estimates:
        mention_count, commit_count = exact[row.branch, row.period]
        assert row.mentions == mention_count
        assert abs(row.n_commits - commit_count) <= max(2, 0.05 * commit_count)


def test_approx_quantile_rank_error_is_within_one_percent(run):
    exact = {
        (ledger, branch): durations
        for ledger, branch, durations in run.stated("closing_times")
    }
    estimates = run.actual("approx_time_to_close").rows
    assert len(estimates) == len(exact)
    for row in estimates:
        durations = exact[row.ledger, row.branch]
        assert row.closed == len(durations)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.01) * len(durations)), 1)
            assert (
                value
                in durations[
                    min_rank - 1 : math.ceil((quantile + 0.01) * len(durations))
                ]
            )


def test_streaming_prune_matches_batch_with_valid_evidence(run):
    evidence = {
        (branch, sha, path) for branch, path, _, sha in run.stated("patch_commit_tags")
    }
    evidence |= {
        (branch, sha, path) for branch, _, path, sha in run.stated("blacklist_entries")
    }
    dropped = run.actual("stream_prune_ledger").rows
    assert to_multiset(row[:3] for row in dropped) == to_multiset(
        row[:3] for row in run.stated("prune_matches")
    )
    assert {row[1:] for row in dropped} <= evidence


def test_descriptions_use_tag_containing_commit(run):
    tag_commit_pairs = {
        (tag, full_sha) for tag, _, full_sha in run.stated("tag_contents")
    }
    releases = dict(run.stated("containing_release"))
    descriptions = run.actual("described_release_names").rows
    assert sorted(row.full_sha for row in descriptions) == sorted(releases)
    for row in descriptions:
        assert (row.tag, row.full_sha) in tag_commit_pairs or row.release == releases[
            row.full_sha
        ]


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_predictions_cover_exactly_the_labelled_rows(run, name):
    assert to_multiset(row[:-1] for row in run.actual(name).rows) == to_multiset(
        run.stated(LABEL_QUERIES[name])
    )


@pytest.mark.parametrize("name", LISTING_QUERIES)
def test_listing_is_ordered_by_row_number(run, name):
    row_numbers = [row.row_no for row in run.actual(name).rows]
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_plans_avoid_nested_loop_joins_and_row_at_a_time_udfs(run):
    for plan in [run.actual(name).plan for name in QUERIES] + run.written_plans:
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan
