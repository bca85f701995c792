"""Anomaly-detector scores in physical units, for either event format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AXO_VERSIONS = ("v3", "v4")
CICADA_VERSIONS = ("2024", "2025")
# Hardware-format AXO scores are stored 16 times the physical score.
AXO_HW_SCALE = 16.0


def _nested(df: DataFrame, record: str, field: str) -> bool:
    schema = df.schema
    return (record in schema.names and isinstance(schema[record].dataType, T.StructType)
            and field in schema[record].dataType.names)


def is_l1nano(df: DataFrame) -> bool:
    """Hardware-format events carry ``axol1tl_{v}_AXOScore`` (or CICADA) instead of ``axol1tl_score_{v}``."""
    names = set(df.schema.names)
    return any(f"axol1tl_{v}_AXOScore" in names for v in AXO_VERSIONS) or any(
        f"CICADA{v}_CICADAScore" in names for v in CICADA_VERSIONS) or _nested(df, "axol1tl", "v4_AXOScore")


def _axo_raw(df: DataFrame, version: str) -> tuple[Column, bool] | None:
    names = set(df.schema.names)
    if f"axol1tl_score_{version}" in names:
        return F.col(f"axol1tl_score_{version}"), False
    if f"axol1tl_{version}_AXOScore" in names:
        return F.col(f"axol1tl_{version}_AXOScore"), True
    if _nested(df, "axol1tl", f"score_{version}"):
        return F.col("axol1tl")[f"score_{version}"], False
    if _nested(df, "axol1tl", f"{version}_AXOScore"):
        return F.col("axol1tl")[f"{version}_AXOScore"], True
    return None


def has_axo_score(df: DataFrame, version: str) -> bool:
    return _axo_raw(df, version) is not None


def axo_score(df: DataFrame, version: str = "v4") -> Column:
    """Physical AXO score as double; hardware units are divided by 16.  Null and NaN pass through."""
    if version not in AXO_VERSIONS:
        raise ValueError(f"unsupported AXO version {version!r}")
    found = _axo_raw(df, version)
    if found is None:
        raise ValueError(f"events have no AXO {version} score")
    col, hw = found
    col = col.cast("double")
    return col / F.lit(AXO_HW_SCALE) if hw else col


def axo_score_raw(df: DataFrame, version: str = "v4") -> tuple[Column, bool]:
    """The stored AXO score and whether it is in hardware units."""
    found = _axo_raw(df, version)
    if found is None:
        raise ValueError(f"events have no AXO {version} score")
    return found[0].cast("double"), found[1]


def has_cicada_score(df: DataFrame, version: str) -> bool:
    return f"CICADA{version}_CICADAScore" in df.schema.names or _nested(df, f"CICADA{version}", "CICADAScore")


def cicada_score(df: DataFrame, version: str = "2024") -> Column:
    """CICADA score as double, unscaled; only hardware-format events carry it."""
    if version not in CICADA_VERSIONS:
        raise ValueError(f"unsupported CICADA version {version!r}")
    if f"CICADA{version}_CICADAScore" in df.schema.names:
        return F.col(f"CICADA{version}_CICADAScore").cast("double")
    if _nested(df, f"CICADA{version}", "CICADAScore"):
        return F.col(f"CICADA{version}")["CICADAScore"].cast("double")
    raise ValueError(f"events have no CICADA {version} score (only hardware-format events do)")
