"""Event selections as boolean Columns.

A trigger path names a stored bit.  In the flat layout the bit is a column
named by the path (``DST_PFScouting_AXONominal``); in the nested layout it is
field ``PFScouting_AXONominal`` of struct ``DST`` (the path split at the first
underscore).  A null bit counts as false.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL_EVENTS = "all_available_triggers"
ANY_L1 = "all_l1_triggers"
# Name parts that mark an L1 bit as not conventional.
NON_CONVENTIONAL = ("CICADA", "AXO", "ZeroBias")


def _bit_column(df: DataFrame, path: str) -> Column | None:
    schema = df.schema
    if path in schema.names and isinstance(schema[path].dataType, T.BooleanType):
        return F.col(path)
    family, _, bit = path.partition("_")
    if family in schema.names and isinstance(schema[family].dataType, T.StructType):
        if bit in schema[family].dataType.names:
            return F.col(family)[bit]
    return None


def has_bit(df: DataFrame, path: str) -> bool:
    return path in (ALL_EVENTS, ANY_L1) or _bit_column(df, path) is not None


def stored_bit(df: DataFrame, path: str) -> Column:
    """The stored decision of ``path``; nulls are false.  Unknown paths raise.

    Written as ``bit <=> true``: never null, and a predicate the Parquet reader
    can evaluate on row-group statistics, so a rarely fired trigger skips the
    row groups where it never fired.
    """
    if path == ALL_EVENTS:
        return F.lit(True)
    if path == ANY_L1:
        return any_conventional_l1(df)
    col = _bit_column(df, path)
    if col is None:
        raise ValueError(f"unknown trigger path {path!r}")
    return col.eqNullSafe(F.lit(True))


def l1_bits(df: DataFrame) -> list[str]:
    """Names (as paths) of every stored L1 bit, flat or nested."""
    schema = df.schema
    flat = [f.name for f in schema.fields if f.name.startswith("L1_") and isinstance(f.dataType, T.BooleanType)]
    nested = []
    if "L1" in schema.names and isinstance(schema["L1"].dataType, T.StructType):
        nested = [f"L1_{f.name}" for f in schema["L1"].dataType.fields if isinstance(f.dataType, T.BooleanType)]
    return list(dict.fromkeys(flat + nested))


def conventional_l1_bits(df: DataFrame) -> list[str]:
    return [p for p in l1_bits(df) if not any(tag in p[len("L1_"):] for tag in NON_CONVENTIONAL)]


def any_conventional_l1(df: DataFrame) -> Column:
    """OR of every conventional L1 bit as one flat array test; false when there are none."""
    bits = conventional_l1_bits(df)
    if not bits:
        return F.lit(False)
    return F.array_contains(F.array(*[stored_bit(df, b) for b in bits]), True)


def pure(df: DataFrame, path: str, trigger: Column | None = None) -> Column:
    """Passes ``path`` and no conventional L1 bit."""
    trigger = stored_bit(df, path) if trigger is None else trigger
    return trigger & ~any_conventional_l1(df)


def orthogonal(df: DataFrame, ortho: str, path: str) -> Column:
    return stored_bit(df, ortho) & stored_bit(df, path)


def pure_label(path: str) -> str:
    return f"pure_L1_{path}"


def orthogonal_label(ortho: str, path: str) -> str:
    return f"{ortho}_{path}"


def seed_of(path: str, detector: str) -> str:
    """Working-point seed of a path: the match of ``AXO\\w+`` (or CICADA) without underscores."""
    m = re.search(detector + r"\w+", path)
    if not m:
        raise ValueError(f"path {path!r} names no {detector} working point")
    return m.group(0).replace("_", "")


def score_above(score: Column, cut: float) -> Column:
    """Strictly above a working point; null and NaN scores fail (NaN > x is true in Spark).

    Never null, and a plain conjunction, so that a filter's comparison reaches the Parquet reader.
    """
    s = score.cast("double")
    return s.isNotNull() & ~F.isnan(s) & (s > F.lit(float(cut)))
