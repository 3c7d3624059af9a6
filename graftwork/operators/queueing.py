"""Convert reviewed fixes into patches, series lines and blacklist entries for their branches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.operators.releases import with_release
from graftwork.operators.trees import BLACKLIST_FILE, PATCH_FOLDER_PREFIX, SERIES_FILE

_HEADERS = {
    "From": "author",
    "Subject": "subject",
    "Git-commit": "full_sha",
    "Upstream-status": "release",
}


def build_backport_queue(
    fixes: DataFrame,
    blacklist_entries: DataFrame,
    commits: DataFrame,
    releases: DataFrame,
    folder: str,
) -> DataFrame:
    """Return each resolved fix's ``action`` and the ``content`` to append to ``path`` in the tree.

    A fix with an ``entry`` in ``blacklist_entries`` is blacklisted. Any other fix becomes a tagged
    patch in ``folder`` if its commit has a diff. In both cases, pruning will then drop the fix.
    """
    if (
        not folder.startswith(PATCH_FOLDER_PREFIX)
        or folder.find("/") != len(folder) - 1
    ):
        raise ValueError(
            f"a patch folder looks like '{PATCH_FOLDER_PREFIX}NAME/', not like '{folder}'"
        )
    headers = (
        F.concat(F.lit(f"{name}: "), column) for name, column in _HEADERS.items()
    )
    patch = F.concat_ws("\n", *headers, F.lit(""), "body", F.lit("---"), "diff")
    patch_path = F.concat(F.lit(folder), "full_sha", F.lit(".patch"))

    def choose_by_action(
        blacklist_value: Column | str, patch_value: Column | str
    ) -> Column:
        return F.when(F.col("entry").isNotNull(), blacklist_value).when(
            F.col("diff") != "", patch_value
        )

    return (
        with_release(
            fixes.join(blacklist_entries.select("id", "entry"), "id", "left"), releases
        )
        .join(
            commits.select("full_sha", "author", "subject", "body", "diff"), "full_sha"
        )
        .select(
            "id",
            "branch",
            choose_by_action("blacklist", "patch").otherwise("no_diff").alias("action"),
            choose_by_action(BLACKLIST_FILE, patch_path).alias("path"),
            choose_by_action(F.concat("entry", F.lit("\n")), patch).alias("content"),
        )
    )


def build_queue_files(queue: DataFrame) -> DataFrame:
    """Build ``(path, position, content)`` rows, with series and blacklist lines in work order.

    Each branch gets a ``branch=NAME`` folder, URL-encoded, as a name may be empty or contain slashes.
    """
    series_entries = queue.filter(F.col("action") == "patch").withColumns(
        {
            "path": F.lit(SERIES_FILE),
            "content": F.concat(F.lit("\t"), "path", F.lit("\n")),
        }
    )
    path = F.concat(F.lit("branch="), F.url_encode("branch"), F.lit("/"), "path")
    file_parts = queue.filter(F.col("path").isNotNull()).unionByName(series_entries)
    return file_parts.select(
        path.alias("path"), F.col("id").alias("position"), "content"
    )
