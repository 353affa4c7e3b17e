"""The command line lists jobs, runs one, and writes a named CSV file."""

import os

from advancescore.__main__ import main
from advancescore.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "cohort_outcomes" in listed


def test_run_writes_named_csv(spark, small_dir, tmp_path, capsys):
    assert main(["run", "cohort_outcomes", "--tables", small_dir, "--out", str(tmp_path), "--name", "cohorts.csv"]) == 0
    assert "cohorts.csv" in capsys.readouterr().out
    lines = (tmp_path / "cohorts.csv").read_text().splitlines()
    assert lines[0] == "SEGMENT,ELIGIBLE,POSITIVE" and len(lines) >= 2
    assert sorted(os.listdir(tmp_path)) == ["cohorts.csv"]


def test_run_prints_an_audit(spark, small_dir, capsys):
    assert main(["run", "loan_refund_wide", "--tables", small_dir, "--audit", "--show", "1"]) == 0
    out = capsys.readouterr().out
    assert "2019-11-01 00:00:00" in out and "loan_refund_wide" in out
