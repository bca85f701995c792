"""Shared plumbing: Arrow batches cut to a byte budget, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigscope.session import new_output_dir
from trigscope.sources.tables import read_table

SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``budget`` bytes of ``column``.

    A slice always has at least one row, so a single text longer than the budget
    still passes whole.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // budget
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text") -> DataFrame:
    """``mapInArrow`` over slices of bounded size; ``work`` turns one slice into one output batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in by_bytes(batches, column):
            yield work(piece)

    return df.mapInArrow(run, schema)


def written(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the session's shared storage and read it back.

    The table cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = new_output_dir(df.sparkSession, step)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_text(column: str = "text") -> F.Column:
    """A text column in which null stands for the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
