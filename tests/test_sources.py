"""Tests for snapshot storage and file-based sources and sinks."""

from __future__ import annotations

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from graftwork import Snapshot
from graftwork.plans import upkeep
from graftwork.queries.intake import file_lines
from graftwork.sources.files import write_files
from graftwork.sources.landing import read_documents
from graftwork.sources.repositories import read_checkout
from graftwork.sources.snapshots import (
    Append,
    MissingTableError,
    Replace,
    StaleSnapshotError,
    delete,
    upsert,
)
from graftwork.sources.sqlite_files import read_sqlite
from tests.support import (
    NOW,
    PAST_TIMESTAMP,
    A,
    B,
    C,
    fix,
    make_df,
    get_physical_plan,
    rows,
    make_tree_file_rows,
)


def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, tmp_path):
    empty_snapshot = Snapshot.latest(spark, tmp_path / "absent")
    assert rows(empty_snapshot.read_or_empty("fixes")) == []
    with pytest.raises(MissingTableError, match="fixes"):
        empty_snapshot.read("fixes")


def test_snapshot_round_trips_special_characters_in_values_and_path(
    spark, table, tmp_path
):
    expected = [
        fix(1, A, "a/b c", "", ""),
        fix(2, A, "A/B C", "µ='x'", None, done=True),
    ]
    location = tmp_path / "odd [place] 100% {x}"
    Snapshot.latest(spark, location).publish(fixes=Replace(table("fixes", expected)))
    assert rows(Snapshot.latest(spark, location).read("fixes")) == expected


def test_failed_write_keeps_previous_snapshot_current(store, table):
    keys_df = table("known_keys", [(1, "sha", A)])
    before = store(fixes=[fix(1, A)]).publish(known_keys=Append(keys_df))
    failing_df = before.read("known_keys").withColumn(
        "name", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        before.publish(
            fixes=Replace(table("fixes", [fix(2, B)])), known_keys=Replace(failing_df)
        )

    current = before.refreshed()
    assert current.version == before.version
    assert rows(current.read("fixes")) == [fix(1, A)]
    assert rows(current.read("known_keys")) == [(1, "sha", A)]


def test_publish_from_stale_snapshot_fails_without_overwriting(store, table):
    base = store(fixes=[fix(1, A)])
    base.publish(fixes=Append(table("fixes", [fix(2, B)])))
    with pytest.raises(StaleSnapshotError):
        base.publish(fixes=Append(table("fixes", [fix(2, C)])))
    assert rows(base.refreshed().read("fixes"), "sha") == [(A,), (B,)]


def test_upsert_and_delete_rewrite_only_files_with_matching_keys(store, table):
    first = store().publish(fixes=Append(table("fixes", [fix(1, A)])))
    second = first.publish(fixes=Append(table("fixes", [fix(2, B), fix(3, C)])))
    upserted = second.publish(
        fixes=upsert(table("fixes", [fix(2, B, done=True), fix(4, B)]), "id")
    )
    final = upserted.publish(fixes=delete(table("fixes", [fix(3, C)]).select("id")))

    assert rows(final.refreshed().read("fixes")) == [
        fix(1, A),
        fix(2, B, done=True),
        fix(4, B),
    ]
    assert set(first.read("fixes").inputFiles()) < set(final.read("fixes").inputFiles())
    assert rows(second.read("fixes"), "id", "done") == [
        (1, False),
        (2, False),
        (3, False),
    ]


def test_fork_does_not_modify_origin(store, table):
    origin = store(fixes=[fix(1, A)]).publish(fixes=Append(table("fixes", [fix(2, B)])))
    fork = origin.fork().publish(fixes=delete(table("fixes", [fix(2, B)]).select("id")))
    assert rows(fork.refreshed().read("fixes")) == [fix(1, A)]
    assert rows(origin.refreshed().read("fixes")) == [fix(1, A), fix(2, B)]


def test_partitioned_table_read_includes_partition_column(spark, table, tmp_path):
    lines = make_tree_file_rows("REL-1", "series.conf", "a") + make_tree_file_rows(
        "", "queue-6.1/x", "b"
    )
    table("tree_lines", lines).write.partitionBy("repo").parquet(
        f"{tmp_path}/tree_lines.parquet"
    )
    assert rows(Snapshot.latest(spark, tmp_path).read("tree_lines")) == lines


def test_replace_tree_preserves_unrelated_files_and_partition_pruning(
    spark, table, tmp_path
):
    stable = make_tree_file_rows("", "queue-6.1/x", "s")
    lines = [
        row
        for branch in ("X", "x", "a/b")
        for row in make_tree_file_rows(branch, "f", "old")
    ] + stable
    table("tree_lines", lines).write.partitionBy("repo").parquet(
        f"{tmp_path}/tree_lines.parquet"
    )
    new_tree_df = make_df(
        spark, "path string, line_no bigint, line string", [("g", 0, "new")]
    )

    def get_input_files(snapshot, condition):
        return set(
            rows(
                snapshot.read("tree_lines")
                .filter(condition)
                .select(F.input_file_name())
            )
        )

    base = Snapshot.latest(spark, tmp_path)
    first = upkeep.replace_tree(base, "source", "X", new_tree_df)
    second = upkeep.replace_tree(first, "source", "x", new_tree_df).refreshed()
    assert get_input_files(second, "repo = 'stable'") == get_input_files(
        base, "repo = 'stable'"
    )
    assert get_input_files(second, "branch IN ('X', 'a/b')") == get_input_files(
        first, "branch IN ('X', 'a/b')"
    )
    expected = [("", "s"), ("X", "new"), ("a/b", "old"), ("x", "new")]
    assert rows(second.fork().read("tree_lines"), "branch", "line") == expected
    assert "PartitionFilters: []" not in get_physical_plan(
        second.read("tree_lines").filter("repo = 'stable'")
    )


def test_corrupt_table_fails_even_with_ignore_corrupt_files(spark, configure, tmp_path):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    # Synthetic test data: a file that is not valid Parquet.
    (tmp_path / "tree_lines.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Snapshot.latest(spark, tmp_path).read("tree_lines").collect()


def test_text_files_are_read_in_sorted_or_given_order(spark, tmp_path):
    # Synthetic test data: "c" is deliberately not valid UTF-8.
    contents = {
        "a b+[1]%20.txt": "µ\r\n".encode(),
        "b": b"",
        "c": b"\xff\xfe",
        "d/10:30": b"deep",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    docs_df = read_documents(spark, str(tmp_path), "report")
    assert rows(docs_df, "doc_seq", "text") == [
        (1, "µ\r\n"),
        (2, ""),
        (3, None),
        (4, "deep"),
    ]
    lines_df = file_lines(spark, str(tmp_path), "report")
    assert rows(lines_df, "doc_seq", "line") == [(1, "µ"), (4, "deep")]

    paths = [tmp_path / name for name in ("d", "absent", "a b+[1]%20.txt", "d/10:30")]
    docs_df = read_documents(spark, paths, "report", first_seq=7)
    assert rows(docs_df, "doc_seq", "text") == [
        (7, "deep"),
        (8, None),
        (9, "µ\r\n"),
        (10, "deep"),
    ]
    assert rows(read_documents(spark, paths[1:2], "report"), "kind", "text") == [
        ("report", None)
    ]

    (tmp_path / "nothing").mkdir()
    assert rows(read_documents(spark, [tmp_path / "nothing"], "report")) == []


@pytest.mark.parametrize("names_per_task", [1, 1000])
def test_directory_listing_skips_only_metadata_files(
    spark, monkeypatch, tmp_path, names_per_task
):
    monkeypatch.setattr("graftwork.sources.files._NAMES_PER_TASK", names_per_task)
    root = tmp_path / "_landing"
    data_files = [".hidden/_deep/.x", "_misc", "net.gz", "patches.x/__alloc.patch"]
    for name in [*data_files, "_SUCCESS", ".net.crc", ".git/HEAD", "half._COPYING_"]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)

    docs_df = read_documents(spark, [root / "_misc", root, root / "_SUCCESS"], "report")
    assert rows(docs_df, "doc_seq", "text") == list(
        enumerate(["_misc", *data_files, "_SUCCESS"], 1)
    )
    assert rows(read_checkout(spark, root), "path", "line") == list(
        zip(data_files, data_files)
    )
    with pytest.raises(FileNotFoundError):
        read_checkout(spark, tmp_path / "absent")


def test_write_files_creates_directory_atomically(spark, tmp_path):
    chunks = [("d/f", 2, "b"), ("d/f", 1, "µ")]
    chunks_df = make_df(spark, "path string, position int, content string", chunks)
    failing_df = chunks_df.withColumn("content", F.raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        write_files(failing_df, tmp_path / "new")
    assert not list(tmp_path.iterdir())
    write_files(chunks_df, tmp_path / "new")
    assert (tmp_path / "new/d/f").read_text() == "µb"
    with pytest.raises(FileExistsError):
        write_files(chunks_df, tmp_path / "new")


def test_write_files_partitions_small_files_by_file_count(spark, tmp_path, monkeypatch):
    path = F.format_string("d%d/%d", F.col("id") % 3, F.col("id") % 30_000)
    chunks_df = spark.range(60_000).select(
        path, -F.col("id"), F.format_string("%d;", "id")
    )
    captured_dfs = []
    map_in_arrow = type(chunks_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(chunks_df), "mapInArrow", spy_map_in_arrow)
    write_files(chunks_df.toDF("path", "position", "content"), tmp_path / "new")
    file_counts_df = (
        captured_dfs[0]
        .groupBy(F.spark_partition_id())
        .agg(F.count_distinct("path").alias("files"))
    )
    assert max(row.files for row in file_counts_df.collect()) < 3000
    written = {file: file.read_text() for file in tmp_path.glob("new/*/*")}
    assert written == {
        tmp_path / f"new/d{n % 3}/{n}": f"{n + 30_000};{n};" for n in range(30_000)
    }


def test_orphaned_task_leaves_no_files_after_failed_write(spark, tmp_path, monkeypatch):
    chunks_df = make_df(
        spark, "path string, position int, content string", [("d/f", 1, "a")]
    )
    pending_writes = []
    map_in_arrow = type(chunks_df).mapInArrow

    def capture_and_fail(df, *args):
        pending_writes.append(map_in_arrow(df, *args))
        raise OSError("lost")

    monkeypatch.setattr(type(chunks_df), "mapInArrow", capture_and_fail)
    with pytest.raises(OSError, match="lost"):
        write_files(chunks_df, tmp_path / "new")
    with pytest.raises(Exception, match="FileNotFoundError"):
        pending_writes[0].count()
    assert not list(tmp_path.iterdir())


def test_read_checkout_returns_lines_with_relative_paths(spark, tmp_path):
    root = tmp_path / "tree [é😀]"
    # Synthetic test data: the patch is deliberately not valid UTF-8.
    contents = {
        "patches.x/a: b": b"J\xf6rg\r\n\nend\n",
        "blacklist.conf": b"x",
        ".git/HEAD": b"no",
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    assert rows(read_checkout(spark, root)) == [
        ("blacklist.conf", 1, "x"),
        ("patches.x/a: b", 1, "J\ufffdrg\r"),
        ("patches.x/a: b", 2, ""),
        ("patches.x/a: b", 3, "end"),
    ]


@pytest.mark.parametrize("ids", [[], [-5, 0, 1, 2, 3, 70, 10**12]])
def test_partitioned_sqlite_read_returns_all_rows(spark, tmp_path, ids):
    facts = [(fix_id, 1, fix_id % 2, 2, 3, None) for fix_id in ids]
    with closing(sqlite3.connect(tmp_path / "a #1.db")) as conn, conn:
        columns = "sha, done, subsys, branch, via, created, updated"
        conn.execute(f"CREATE TABLE fixes (id INTEGER PRIMARY KEY, {columns})")
        conn.executemany(
            f"INSERT INTO fixes VALUES (?, ?, ?, ?, ?, ?, '{PAST_TIMESTAMP}', '{NOW}')",
            facts,
        )
    facts_df = read_sqlite(spark, tmp_path / "a #1.db", "fix_facts", rows_per_task=2)
    assert rows(facts_df) == [(*fact, PAST_TIMESTAMP, NOW) for fact in facts]
