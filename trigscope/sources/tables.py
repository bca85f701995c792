"""Reading the event and bookkeeping tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# An event is named by these three columns; rows equal in them are copies.
EVENT_KEY = ("run", "luminosityBlock", "event")

SCOUTING = "scouting_events"
L1NANO = "l1nano_events"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_schemas: dict[tuple[str, str], StructType] = {}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table; files with different columns are combined by column name.

    The combined columns are found once for each table and application, since that takes a look into
    every file; columns that files added later bring along are not seen until the next application.
    """
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path)
    if key not in _schemas:
        _schemas[key] = spark.read.option("mergeSchema", "true").parquet(path).schema
    return spark.read.schema(_schemas[key]).parquet(path)


def read_damaged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table without what can't be read of its Parquet parts; ``part`` is the hash of each row's part."""
    found = spark.read.option("ignoreCorruptFiles", "true").option("mergeSchema", "true").parquet(table_path(root, name))
    return found.withColumn("part", F.xxhash64("_metadata.file_path"))


def table_parts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``part`` (as above), ``path`` and ``size_bytes`` of every part of a table, found without opening them."""
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
    return parts.select(F.xxhash64("_metadata.file_path").alias("part"), "path", F.col("length").alias("size_bytes"))


def distinct_events(df: DataFrame, key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """One row per event key.

    Rows with the same key are whole-row copies, so every value derived from them
    is equal as well, and dropping repeated rows of the projected columns keeps
    exactly one row per key.  That is a hash aggregate over the projected columns
    with a map-side partial step: copies collapse inside each task before the
    shuffle, so even a group of copies holding a large share of all rows reaches
    the reducers as at most one row per task.  (Picking one row per key with
    ``first()`` would sort whenever the projection holds arrays; shuffling on the
    key alone would send every copy of a hot group to one task.)  Call this after
    projecting the columns (or derived values) a job needs, so the shuffle carries
    only those.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"projection lacks the event key column(s) {missing}")
    return df.distinct()


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """A table this library wrote partitioned by names, with those names as text.

    Spark reads the values of partition folders as numbers where they look like some,
    which turns a dataset called ``02024`` into 2024.
    """
    found = spark.read.parquet(path).schema
    names = ("dataset", "trigger", "run_label")
    schema = StructType([StructField(f.name, StringType() if f.name in names else f.dataType) for f in found])
    return spark.read.schema(schema).parquet(path)
