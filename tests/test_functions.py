"""Tests for the general helpers: ordering, skewed joins, hash lookups and shared storage."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from graftwork.functions.appending import first_per_key, assign_ids_to_new_rows
from graftwork.functions.hashes import HashSearch
from graftwork.functions.joins import BROADCAST_BYTES, join_aggregate, salted_join
from graftwork.functions.ordering import add_row_numbers, with_previous_values
from graftwork.functions.staging import (
    get_shared_dir,
    stage,
    stage_concurrently,
    staging_scope,
)
from graftwork.operators.history import resolve_commits
from graftwork.operators.learning import area_under_roc
from graftwork.sources.storage import StoragePath
from tests.support import commit, make_df, get_physical_plan, rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_row_numbering_spreads_skewed_key_across_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    groups = ["hot"] * 7 + [None, "", "é"]
    data = [
        (groups[row_id % 10], row_id)
        for row_id in random.Random(1).sample(range(9000), 3000)
    ]
    numbered_df = add_row_numbers(
        make_df(spark, "name string, id bigint", data), ["name", "id"], start=5
    )

    sorted_rows = sorted(data, key=lambda row: (row[0] is not None, row))
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 5)
    ]
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(data) / 5


def test_previous_values_forward_fill_across_all_null_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    values = {40: "first", 41: "", 900: "last"}
    df = make_df(
        spark,
        "id bigint, value string",
        [(row_id, values.get(row_id)) for row_id in range(1000)],
    )
    expected = [None] * 41 + ["first"] + [""] * 859 + ["last"] * 99
    filled_df = with_previous_values(df, ["id"], "value")
    assert rows(filled_df, "id", "previous_value") == list(enumerate(expected))


@pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 0], ids=["small batch", "large batch"]
)
def test_large_table_assigns_ids_only_to_new_keys_in_arrival_order(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("graftwork.functions.joins.BROADCAST_BYTES", limit)
    existing_df = spark.range(600_000).selectExpr("id", "string(id) AS name")
    incoming_df = make_df(
        spark, "at bigint, name string", enumerate(["z", "17", "", "z", "0", "a"])
    )
    new_df = assign_ids_to_new_rows(
        first_per_key(incoming_df, ["name"], ["at"]),
        existing_df,
        ["name"],
        ["at"],
        "id",
    )
    assert rows(new_df, "id", "name") == [(600_000, "z"), (600_001, ""), (600_002, "a")]


def test_join_aggregate_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 30_000 for row in joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_matches_plain_join_and_balances_two_sided_skew(spark, configure):
    configure({"spark.sql.shuffle.partitions": "13"})
    left_df = spark.range(300).selectExpr("id AS a", "if(id < 200, 0, id) AS key")
    right_df = spark.range(900).selectExpr(
        "id AS b", "if(id < 250 OR id > 280, 0, id) AS key"
    )
    joined_df = salted_join(left_df, right_df, "key", part_size=10)

    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.25


def test_salted_left_join_keeps_unmatched_rows_once(spark):
    left_df = make_df(
        spark, "a bigint, key bigint", [(1, 0), (2, 7), (3, None), (4, 8)]
    )
    right_df = make_df(
        spark, "b bigint, key bigint", [(1, 0)] * 9 + [(2, 7)] + [(3, None)] * 4
    )
    assert rows(salted_join(left_df, right_df, "key", "left", 1)) == rows(
        left_df.join(right_df, "key", "left")
    )


def test_single_digit_hash_search_scans_only_its_branch(spark, table):
    lines = [
        ("source", branch, "x", 1, "0123456789abcdef" * 9) for branch in ("X", "Y", "Z")
    ]
    search_df = make_df(
        spark, "sha string, branch string", [("a", "X"), ("123456789abc", "Y")]
    )
    matches_df = HashSearch(search_df, "sha", ["branch"]).in_lines(
        table("tree_lines", lines)
    )
    short_hash_scan, long_hash_scan = (
        line
        for line in get_physical_plan(matches_df).splitlines()
        if "FileScan" in line
    )
    assert "EqualTo(branch,X)" in short_hash_scan and ">= 1)" in short_hash_scan
    assert "EqualTo(branch,Y)" in long_hash_scan and ">= 12)" in long_hash_scan
    assert rows(matches_df) == [("123456789abc", "Y")] * 9 + [("a", "X")]


def test_area_under_roc_is_exact(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(4)
    predictions = [
        (0.5 + rng.randrange(40) * 1e-9, rng.random() < 0.3) for _ in range(300)
    ]
    pair_scores = [
        (a > b) + (a == b) / 2
        for a, label_a in predictions
        if label_a
        for b, label_b in predictions
        if not label_b
    ]
    auc = area_under_roc(
        spark.createDataFrame(predictions, "score double, label boolean")
    )
    assert auc == pytest.approx(sum(pair_scores) / len(pair_scores), abs=1e-12)


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def test_hash_lookups_match_brute_force_prefix_and_substring_search(
    spark, table, monkeypatch, limit
):
    monkeypatch.setattr("graftwork.functions.joins.BROADCAST_BYTES", limit)
    rng = random.Random(3)

    def generate_string(length, alphabet="ab"):
        return "".join(rng.choices(alphabet, k=length))

    hashes = sorted({generate_string(40) for _ in range(60)})
    search_hashes = [generate_string(rng.randint(1, 9)) for _ in range(80)] + [
        hashes[0],
        hashes[1] + "a",
    ]
    search_hashes += [sha[: rng.randint(10, 39)] + "a" for sha in hashes[:20]]
    search_df = make_df(spark, "sha string", zip(search_hashes))

    expected = []
    for sha in search_hashes:
        matches = [full_sha for full_sha in hashes if full_sha.startswith(sha)]
        expected.append((sha, len(matches), matches[0] if len(matches) == 1 else None))
    resolved_df = resolve_commits(
        search_df, "sha", table("commits", map(commit, hashes))
    )
    assert rows(resolved_df, "sha", "matches", "full_sha") == sorted(expected)

    lines = [generate_string(30, "aaabbb Aé") for _ in range(20)] + [f"b{hashes[1]}ab"]
    lines_df = make_df(spark, "line string", zip(lines))
    mentioned_df = HashSearch(search_df, "sha").in_lines(lines_df).intersect(search_df)
    assert rows(mentioned_df) == sorted(
        {(sha,) for sha in search_hashes for line in lines if sha in line}
    )


def test_stage_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(str(tmp_path) in file for file in stage(session.range(3)).inputFiles())


def test_staging_scope_removes_only_its_own_tables(spark):
    unscoped_df = stage(spark.range(1))
    with staging_scope():
        scoped_dfs = stage_concurrently(spark.range(2), spark.range(3))
    files_exist = [
        StoragePath(spark, df.inputFiles()[0]).is_file()
        for df in (unscoped_df, *scoped_dfs)
    ]
    assert files_exist == [True, False, False]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
