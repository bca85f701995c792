"""Numbering rows within groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_output_dir


def positions(df: DataFrame, group: list[str], order: list[str], name: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its ``group`` in ``order``.

    A window partitioned by the group would put a whole group in one task.
    Instead rows are range-partitioned and sorted by (group, order), so a large
    group spreads over many tasks; each task counts its rows per group; a
    running sum over those counts (one row per task and group) gives each task's
    offset, and a row's position is that offset plus its index inside the task.
    ``order`` must make rows distinct within a group.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    cols = [*group, *order]
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # offsets has one row per task and group, a bound set by the partition count.
    out = ranged.join(F.broadcast(offsets), ["_pid", *group])
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("int")).drop(
        "_pid", "_mid", "_first", "_off")


def running_totals(df: DataFrame, group: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before each one, within its ``group`` in ``order``.

    Sorted rows are written with their partition, so a lost executor can't change their order.  Each task then
    sums its own rows, on top of what the partitions before it hold of the same group.
    """
    spark = df.sparkSession
    out = new_output_dir(spark, "running_totals")
    keys = [F.col(c) for c in group]
    ranged = df.repartitionByRange(*keys, *order).withColumn("_pid", F.spark_partition_id())
    ranged.write.parquet(out)
    ranged = spark.read.schema(ranged.schema).parquet(out)
    parts = ranged.groupBy(*group, "_pid").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, "_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(parts, [*group, "_pid"]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_pid", "_before", "_inside")
