"""The command-line entry: listing jobs and writing one job's result."""

import os

from trigscope.__main__ import jobs, main
from trigscope.plans import selections


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "study_default" in out and "resonance_scan" in out
    assert all(line.split(maxsplit=1)[1:] for line in out.strip().splitlines())
    assert len(jobs()) >= 90


def test_a_job_writes_its_result(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "cutflow")
    assert main(["cutflow", folder, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(selections.cutflow(spark, folder).collect())
