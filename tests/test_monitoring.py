"""Monitoring jobs against DuckDB restatements and small invented tables."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from trigscope.operators.positions import running_totals


def test_running_totals_cross_partitions(spark):
    rows = [("a", i % 50, i) for i in range(500)] + [("b", 3, 7), ("c", 1, 2), ("c", 2, 5)]
    df = spark.createDataFrame(rows, "g string, place int, n int").groupBy("g", "place").sum("n").toDF("g", "place", "n")
    found = {(r.g, r.place): r.before for r in running_totals(df, ["g"], [F.desc("place")], "n", "before").collect()}
    total = {(g, p): sum(n for h, q, n in rows if h == g and q > p) for g, p, _ in rows}
    assert found == total
