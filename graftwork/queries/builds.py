"""Queries about the build options affected by pending fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graftwork.operators import configs
from graftwork.plans.listings import read_build_config, get_resolved_pending_fixes
from graftwork.sources.snapshots import Snapshot


def flatten_config_map(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the build configuration into one table mapping branch and file to option values."""
    return configs.config_map(read_build_config(Snapshot.latest(spark, folder)))


def config_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the build options and values controlling each pending fix's files on its branch."""
    store = Snapshot.latest(spark, folder)
    return configs.config_impact(
        get_resolved_pending_fixes(store, "files"), read_build_config(store)
    )


def build_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report pending fixes that affect compiled code, by branch, architecture and flavor."""
    store = Snapshot.latest(spark, folder)
    return configs.build_exposure(
        get_resolved_pending_fixes(store, "files"), read_build_config(store)
    )
