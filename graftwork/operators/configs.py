"""Build configuration: map each branch's files to their build options and option values."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwork.functions.joins import guard_broadcast, join_aggregate, salted_join
from graftwork.operators.history import explode_changed_files

_FILE = ["dir", "file", "branch"]
_OPTION = ["config", "branch"]
_TARGET = ["arch", "flavor"]
_LISTING_ORDER = ["file_no", *_TARGET, "value", "config"]


class BuildConfig(NamedTuple):
    """The options that build each file, and their values per architecture and flavor."""

    files: DataFrame
    values: DataFrame

    def of_branches(self, branches: list[str] | None) -> BuildConfig:
        """Filter the configuration to ``branches``, or keep all branches if None."""
        if branches is None:
            return self
        return BuildConfig(
            *(table.filter(F.col("branch").isin(branches)) for table in self)
        )


def config_map(config: BuildConfig) -> DataFrame:
    """Return one row per branch, file, option and value, keeping options without values."""
    joined = _join_option_values(config.files, config)
    return joined.select("branch", "dir", "file", "config", *_TARGET, "value")


def expand_config_star(tables: Mapping[str, DataFrame]) -> BuildConfig:
    """Denormalize the build configuration star schema, replacing dimension IDs with names."""

    def join_dimensions(facts: DataFrame, **join_types: str) -> DataFrame:
        for dimension, how in join_types.items():
            column_mapping = {"id": f"{dimension}_id", "name": dimension}
            dimension_df = tables[f"conf_{dimension}_names"].withColumnsRenamed(
                column_mapping
            )
            facts = facts.join(dimension_df, f"{dimension}_id", how)
        return facts

    files = join_dimensions(
        tables["conf_file_facts"],
        file="inner",
        dir="inner",
        branch="inner",
        config="left",
    )
    values = join_dimensions(
        tables["conf_value_facts"],
        config="inner",
        branch="inner",
        arch="left",
        flavor="left",
    )
    return BuildConfig(
        files.select(*_FILE, "config"), values.select(*_OPTION, *_TARGET, "value")
    )


def config_impact(resolved_fixes: DataFrame, config: BuildConfig) -> DataFrame:
    """List the build option values for the ``files`` changed by each fix's commit."""
    row_no = F.row_number().over(Window.partitionBy("id").orderBy(*_LISTING_ORDER))
    return _compute_impact(resolved_fixes, config).select(
        "id",
        row_no.cast("bigint").alias("row_no"),
        "file_no",
        "arch",
        "flavor",
        "config",
        "value",
        "label",
    )


def config_labels(resolved_fixes: DataFrame, config: BuildConfig) -> DataFrame:
    """Return ``(id, configs)`` with each fix's non-null labels in ``config_impact`` order."""
    sorted_labels = F.sort_array(F.collect_list(F.struct(*_LISTING_ORDER, "label")))
    labelled = _compute_impact(resolved_fixes, config).filter(
        F.col("label").isNotNull()
    )
    return labelled.groupBy("id").agg(sorted_labels["label"].alias("configs"))


def build_exposure(resolved_fixes: DataFrame, config: BuildConfig) -> DataFrame:
    """Count fixes to built-in, modular and other code per branch, architecture and flavor."""
    level = F.when(F.col("value") == "y", 2).when(F.col("value") == "m", 1).otherwise(0)
    levels = guard_broadcast(config.values).dropna(subset=_TARGET)
    # Deduplicate before joining to avoid fan-out from duplicate rows.
    levels = levels.select(*_OPTION, *_TARGET, level.alias("level")).distinct()
    options = join_aggregate(
        _get_touched_files(resolved_fixes),
        guard_broadcast(config.files).distinct(),
        _FILE,
        "inner",
    )
    return (
        join_aggregate(options, levels, _OPTION, "inner")
        .groupBy("branch", *_TARGET, "id")
        .agg(F.max("level").alias("level"))
        .groupBy("branch", *_TARGET)
        .agg(
            F.count_if(F.col("level") == 2).alias("built_in"),
            F.count_if(F.col("level") == 1).alias("as_module"),
            F.count_if(F.col("level") == 0).alias("other"),
        )
    )


def _get_touched_files(resolved_fixes: DataFrame) -> DataFrame:
    return explode_changed_files(resolved_fixes.select("id", "branch", "files"))


def _join_option_values(options: DataFrame, config: BuildConfig) -> DataFrame:
    return salted_join(options, guard_broadcast(config.values), _OPTION, "left")


def _compute_impact(resolved_fixes: DataFrame, config: BuildConfig) -> DataFrame:
    """Join option values for the changed files only, and add a display label."""
    label = F.concat(
        "arch", F.lit("/"), "flavor", F.lit(":"), "config", F.lit("="), "value"
    )
    options = _get_touched_files(resolved_fixes).join(
        guard_broadcast(config.files), _FILE
    )
    return _join_option_values(options, config).withColumn("label", label)
