"""Saved analysis runs: histogram contents, cutflows, run records and axis definitions."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from .tables import read_table, table_path

AXIS_SCHEMA = "hist string, dim string, axis_name string, bins int, lo double, hi double, transform string"
CONTENT_KEY = ("run_id", "trigger", "hist", "object", "bin_x", "bin_y")


def contents(saved_hists: DataFrame) -> DataFrame:
    """Histogram contents with split bins added: one row per (run, trigger, hist, object, bin).

    Grouping treats null ``object`` and ``bin_y`` as equal values.  Zero-count rows stay.
    """
    return (saved_hists.groupBy(*CONTENT_KEY)
            .agg(F.sum("sumw").alias("sumw"), F.sum("sumw2").alias("sumw2")))


def newest_runs(runs: DataFrame) -> DataFrame:
    """The newest run of each dataset: largest ``started_at``, ties to the larger ``run_id``."""
    best = runs.groupBy("dataset").agg(F.max(F.struct("started_at", "run_id")).alias("b"))
    return best.select("dataset", F.col("b.run_id").alias("run_id"), F.col("b.started_at").alias("started_at"))


def axes(hist_axes: DataFrame) -> DataFrame:
    """One row per histogram with its x (and y, if 2D) axis: bins, lo, hi, transform."""
    a = hist_axes.dropDuplicates(["hist", "dim"])
    x = a.filter(F.col("dim") == "x").select("hist", F.col("bins").alias("bins_x"), F.col("lo").alias("lo_x"),
                                              F.col("hi").alias("hi_x"), F.col("transform").alias("transform_x"))
    y = a.filter(F.col("dim") == "y").select("hist", F.col("bins").alias("bins_y"), F.col("lo").alias("lo_y"),
                                              F.col("hi").alias("hi_y"), F.col("transform").alias("transform_y"))
    return x.join(y, "hist", "left")


def saved_contents(spark: SparkSession, root: str) -> DataFrame:
    return contents(read_table(spark, root, "saved_hists"))


def run_label(moment: _dt.datetime) -> str:
    """Run label: the UTC second of the start, ``YYYYMMDD_HHMMSS``."""
    return moment.astimezone(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def save_run(spark: SparkSession, hists: DataFrame, cutflow: DataFrame, axis_rows: list[tuple], request_json: str,
             module: str, started: _dt.datetime, out: str | None = None) -> str:
    """Save one study's results and return their folder.

    ``hists`` and ``cutflow`` carry a ``dataset`` column; each dataset becomes a run of its own.  The folder
    holds ``hist_runs``, ``saved_hists``, ``saved_cutflows`` and ``hist_axes`` in the layout of the input tables,
    so every job over saved runs works on it.  Contents and cutflows lie under dataset, module and run label.
    """
    out = out or new_output_dir(spark, "results")
    label = run_label(started)
    # One number for each dataset, module and save; runs saved elsewhere get other numbers.
    run_id = F.shiftrightunsigned(F.xxhash64("dataset", F.lit(module), F.lit(label), F.lit(uuid.uuid4().hex)), 1)
    under = {"of_dataset": F.col("dataset"), "of_module": F.lit(module), "of_run_label": F.lit(label)}
    for name, rows in (("saved_cutflows", cutflow), ("saved_hists", hists)):
        placed = rows.withColumns({"run_id": run_id, **under}).drop("dataset")
        placed.write.partitionBy(*under).parquet(table_path(out, name))
    runs = cutflow.select("dataset").distinct().select(
        run_id.alias("run_id"), "dataset", F.lit(label).alias("run_label"),
        F.lit(started.astimezone(_dt.timezone.utc)).cast("timestamp").alias("started_at"),
        F.lit(module).alias("module"), F.lit(request_json).alias("request"))
    runs.write.parquet(table_path(out, "hist_runs"))
    spark.createDataFrame(axis_rows, AXIS_SCHEMA).coalesce(1).write.parquet(table_path(out, "hist_axes"))
    return out


def saved_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table of a saved study with the dataset, module and run label of each row's run."""
    rows = read_table(spark, out, table).drop("of_dataset", "of_module", "of_run_label")
    runs = read_table(spark, out, "hist_runs").select("run_id", "dataset", "module", "run_label")
    return rows.join(runs, "run_id")
