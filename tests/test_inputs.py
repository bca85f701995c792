"""Inputs the supplied tables don't show: mixed columns, odd names, empty lists, missing collections."""

import json
import os

import pytest
from pyspark.sql import functions as F

from trigscope.operators import observables
from trigscope.operators.histograms import Hist, fill, values_of
from trigscope.plans import files, saved
from trigscope.functions.axes import Axis
from trigscope.sources.tables import read_back, read_table


def test_files_with_other_columns_are_combined(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, True)], "event long, L1_A boolean").write.parquet(path)
    spark.createDataFrame([(2, True)], "event long, L1_B boolean").write.mode("append").parquet(path)
    assert {tuple(r) for r in read_table(spark, str(tmp_path), "t").select("event", "L1_A", "L1_B").collect()} == {(1, True, None), (2, None, True)}


def test_dataset_names_stay_text(spark, tmp_path):
    path = str(tmp_path / "out")
    spark.createDataFrame([("02024", 1), ("0001", 2)], "dataset string, n int").write.partitionBy("dataset").parquet(path)
    assert {(r.dataset, r.n) for r in read_back(spark, path).collect()} == {("02024", 1), ("0001", 2)}


def test_damaged_parts_are_skipped_and_reported(spark, tmp_path):
    # Invented events; one part is cut short and another holds no Parquet at all.
    body = json.dumps({"d": {"files": ["/s/a.root", "/s/b.root", "/s/c.root"]}})
    spark.createDataFrame([("m", body)], "manifest_name string, body string").write.parquet(str(tmp_path / "manifests.parquet"))
    spark.createDataFrame([(f"/s/{f}.root", 9) for f in "abc"], "path string, size_bytes long").write.parquet(str(tmp_path / "file_listing.parquet"))
    schema = "source_file string, run long, luminosityBlock long, event long"
    spark.createDataFrame([("/s/a.root", 1, 1, i) for i in (1, 2, 2)], schema).coalesce(1).write.parquet(str(tmp_path / "l1nano_events.parquet"))
    events = tmp_path / "scouting_events.parquet"
    for name, first in (("a", 3), ("b", 5)):
        spark.createDataFrame([(f"/s/{name}.root", 1, 1, first)], schema).coalesce(1).write.mode("append").parquet(str(events))
    (cut,) = [p for p in events.glob("part-*") if b"/s/b.root" in p.read_bytes()]
    cut.write_bytes(cut.read_bytes()[:-20])
    (events / "part-junk.parquet").write_bytes(b"not a table")
    for crc in events.glob(".*.crc"):
        crc.unlink()
    (row,) = files.scan_tolerant(spark, str(tmp_path)).collect()
    assert (row.n_listed, row.n_read, row.n_skipped, row.n_events) == (3, 1, 2, 3)
    damaged = spark.read.parquet(files.save_tolerant_scan(spark, str(tmp_path)) + "/damaged_parts")
    assert {os.path.basename(r.path) for r in damaged.collect()} == {cut.name, "part-junk.parquet"}


def test_missing_collections_fail_at_once(spark):
    with pytest.raises(ValueError, match="no field"):
        observables.event_mult(spark.createDataFrame([([1.0],)], "L1Jet_pt array<double>"), "l1")


def test_a_hundred_triggers_fill_in_one_pass(spark):
    events = spark.range(50).select(F.lit("d").alias("dataset"), F.lit(1).alias("run"), F.lit(1).alias("luminosityBlock"), F.col("id").alias("event"), F.col("id").cast("double").alias("x"))
    selections = [(f"t{i}", F.col("event") >= i) for i in range(100)]
    filled = fill(events, selections, [Hist.one_d("x", Axis("x", 5, 0.0, 50.0), values_of(F.col("x")))], cutflow=True)
    counts = {r.selection: r.n_events for r in filled.cutflow.collect()}
    assert counts == {"start": 50} | {f"t{i}": max(0, 50 - i) for i in range(100)}
    assert filled.hists.agg(F.sum("n")).first()[0] == sum(max(0, 50 - i) for i in range(100))


def test_complete_efficiency_runs_count_their_triggers(spark, tmp_path):
    request = json.dumps({"triggers": ["A", "B"], "orthogonal_trigger": "L1_Z", "histograms": ["h"]})
    spark.createDataFrame([("r", "d", "efficiency", "l", request)], "run_id string, dataset string, module string, run_label string, request string").write.parquet(str(tmp_path / "hist_runs.parquet"))
    rows = [("r", "h", t) for t in ("L1_Z", "L1_Z_A", "L1_Z_B")]
    spark.createDataFrame(rows, "run_id string, hist string, trigger string").write.parquet(str(tmp_path / "saved_hists.parquet"))
    (row,) = saved.request_coverage(spark, str(tmp_path)).collect()
    assert (row.n_rows, row.n_requested_triggers_saved) == (3, 2)
