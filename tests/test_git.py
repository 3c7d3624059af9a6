"""Test release names and the README's export commands against real git on synthetic histories."""

from __future__ import annotations

import os
import random
import shutil
import subprocess
from datetime import timedelta
from pathlib import Path

import pytest

from graftwork.functions.times import EPOCH
from graftwork.operators.descriptions import describe_commits
from graftwork.plans import listings, upkeep
from graftwork.sources.landing import read_documents
from graftwork.sources.repositories import read_tags
from graftwork.sources.snapshots import Replace
from tests.support import commit, rows

pytestmark = pytest.mark.skipif(not shutil.which("git"), reason="needs git")

START_EPOCH_SECONDS = 1_600_000_000
TOPIC_MERGED_TWICE = [[], [0], [0, 1], [2], [3], [1], [4, 5]]


@pytest.fixture
def shell(tmp_path):
    """Run shell commands in a new repository, isolated from the global and system git config."""
    isolated_env = os.environ | {
        "GIT_CONFIG_GLOBAL": os.devnull,
        "GIT_CONFIG_NOSYSTEM": "1",
    }

    def run(command, stdin=""):
        options = {"cwd": tmp_path, "env": isolated_env, "input": stdin, "text": True}
        return subprocess.check_output(command, shell=True, **options)

    run("git init --quiet --initial-branch=main")
    return run


def build_git_history(shell, parents, tags):
    """Create commits and tags with ``git fast-import`` and return the commit hashes.

    ``parents[n]`` lists the parent indices of commit n. Each tag is a
    ``(name, commit_index, offset_seconds)`` tuple.
    """
    script = []
    for index, parent_indices in enumerate(parents):
        script += [
            "reset refs/heads/main",
            "commit refs/heads/main",
            f"mark :{index + 1}",
        ]
        script += [
            f"committer Dev <dev@example.org> {START_EPOCH_SECONDS + index} +0000",
            f"data <<.\nstep {index}\n.",
        ]
        script += [
            f"{'merge' if i else 'from'} :{parent + 1}"
            for i, parent in enumerate(parent_indices)
        ]
        script += [f"M 644 inline net/core.c\ndata <<.\nline {index}\n.", ""]
    for name, index, offset_seconds in tags:
        script += [f"tag {name}", f"from :{index + 1}"]
        script += [
            f"tagger Dev <dev@example.org> {START_EPOCH_SECONDS + offset_seconds} +0000",
            "data 0",
        ]
    script += [f"get-mark :{index + 1}" for index in range(len(parents))]
    return shell("git fast-import --quiet", "\n".join([*script, ""])).split()


def generate_random_histories(count, size):
    """Generate disconnected, merge-heavy histories with tied and out-of-order tag timestamps."""
    rng = random.Random(7)
    parents = list(TOPIC_MERGED_TWICE)
    tags = [("v1", 6, 0)]
    for _ in range(count):
        root_index, lookback = len(parents), rng.choice([3, 6, 12])
        for index in range(root_index, root_index + size):
            candidates = range(max(root_index, index - lookback), index)
            parents.append(
                rng.sample(
                    candidates, min(len(candidates), rng.choice([1, 1, 2, 2, 3]))
                )
            )
        tagged_indices = [
            len(parents) - 1,
            *rng.choices(range(root_index, len(parents)), k=3),
        ]
        tags += [
            (f"r{root_index}.{i}", index, rng.randrange(3))
            for i, index in enumerate(tagged_indices)
        ]
    return parents, tags


@pytest.mark.parametrize("block_size", [15, 100_000])
def test_descriptions_match_git_describe(shell, table, block_size):
    if tuple(map(int, shell("git version").split()[2].split(".")[:2])) >= (2, 40):
        pytest.skip("newer versions of git prefer the nearest tag to the oldest")
    parents, tags = generate_random_histories(count=40, size=50)
    hashes = build_git_history(shell, parents, tags)
    git_descriptions = zip(
        hashes,
        shell("xargs git describe --contains --always", " ".join(hashes)).split(),
    )

    commits = [
        commit(sha, [hashes[index] for index in parent_indices])
        for sha, parent_indices in zip(hashes, parents)
    ]
    tag_rows = [
        (name, hashes[index], EPOCH + timedelta(seconds=offset_seconds))
        for name, index, offset_seconds in tags
    ]
    descriptions_df = describe_commits(
        table("commits", commits), table("release_tags", tag_rows), block_size
    )
    actual = dict(rows(descriptions_df, "full_sha", "description"))
    assert actual[hashes[1]] == "v1~3^2"
    assert actual == {
        sha: None if sha.startswith(name) else name for sha, name in git_descriptions
    }


def test_readme_export_commands_produce_paths_diffs_and_releases(
    spark, shell, store, tmp_path
):
    hashes = build_git_history(
        shell, TOPIC_MERGED_TWICE, [("v6.0", 0, 0), ("v6.1", 6, 9)]
    )
    (tmp_path / "history").mkdir()
    for line in (
        Path(__file__).parents[1].joinpath("README.md").read_text().splitlines()
    ):
        if line.startswith("git "):
            shell(line)

    docs_df = read_documents(spark, [tmp_path / "history"], "commit_log")
    snapshot, _ = upkeep.import_commit_diffs(store(), docs_df, strict=True)
    snapshot = snapshot.publish(
        release_tags=Replace(read_tags(spark, tmp_path / "tags"))
    )
    assert rows(listings.get_first_releases(snapshot)) == sorted(
        zip(hashes, ["v6.0", *["v6.1"] * 6])
    )
    (commit_row,) = snapshot.read("commits").filter("subject = 'step 4'").collect()
    assert (commit_row.parents, commit_row.files) == ([hashes[3]], ["net/core.c"])
    assert commit_row.diff.endswith("@@ -1 +1 @@\n-line 3\n+line 4\n")
    hunks = rows(snapshot.read("commit_hunks"), "full_sha", "path", "added", "removed")
    assert hunks == sorted(
        (hashes[index], "net/core.c", 1, 1) for index in (1, 3, 4, 5)
    )
