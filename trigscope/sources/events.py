"""Event sources: reading datasets and nesting flat branches into collections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_events(spark: SparkSession, paths: list[str], datasets: list[str] | None = None, *,
                required: tuple[str, ...] = ()) -> DataFrame:
    """Read event files and keep the named datasets (all when None).

    Inputs with different trigger menus are combined by column name; a bit one
    of them lacks reads as null.  Names match exactly.  Columns listed in
    ``required`` must exist, or the job fails before reading any data.
    """
    frames = [spark.read.parquet(p) for p in paths]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"events lack column(s) {missing}")
    if datasets is not None:
        df = df.filter(F.col("dataset").isin(list(datasets)))
    return df


def nest(df: DataFrame) -> DataFrame:
    """Group flat ``P_f`` columns (split at the first underscore) into nested columns.

    List columns of one prefix become ``array<struct>`` (element i from position i
    of each list); scalar columns of one prefix become a ``struct``.  Trigger bits
    become structs per family (``DST``, ``L1``, ``HLT``).  Columns without an
    underscore stay as they are.
    """
    groups: dict[str, list[T.StructField]] = {}
    plain: list[str] = []
    for f in df.schema.fields:
        prefix, sep, rest = f.name.partition("_")
        if not sep or f.name in ("source_file",) or prefix in ("luminosityBlock",):
            plain.append(f.name)
            continue
        groups.setdefault(prefix, []).append(f)
    out = [F.col(c) for c in plain]
    for prefix, fields in groups.items():
        lists = [f for f in fields if isinstance(f.dataType, T.ArrayType)]
        scalars = [f for f in fields if not isinstance(f.dataType, T.ArrayType)]
        if lists and not scalars:
            out.append(F.arrays_zip(*[F.col(f.name).alias(f.name.partition("_")[2]) for f in lists]).alias(prefix))
        elif scalars and not lists:
            out.append(F.struct(*[F.col(f.name).alias(f.name.partition("_")[2]) for f in scalars]).alias(prefix))
        else:
            out.extend(F.col(f.name) for f in fields)
    return df.select(*out)
