"""Shared pieces of the jobs: reading inputs and the selections of a trigger list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators.selections import stored_bit
from ..sources.tables import L1NANO, SCOUTING, read_table

DEFAULT_TRIGGERS = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight", "DST_PFScouting_ZeroBias")


def scouting(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCOUTING)


def l1nano(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, L1NANO)


def stored_selections(df: DataFrame, paths: tuple[str, ...] | list[str]) -> list[tuple[str, Column]]:
    """(label, predicate) for stored trigger paths; the label is the path."""
    return [(p, stored_bit(df, p)) for p in paths]
