"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from contrail.__main__ import job_names, main


def test_list(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "airline_pair_cooccurrence" in listed


def test_run_and_write(spark, small_folder, tmp_path):
    out = os.path.join(tmp_path, "summary")
    assert main(["flight_summary_report", small_folder, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].missing_dates >= 0
