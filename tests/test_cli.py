"""The command line lists reports and runs one of them."""

from __future__ import annotations

import tempfile

from audiscope import cli


def test_lists_reports(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "rule_creator_ranking" in names and "model_selection_job" in names


def test_runs_a_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="audiscope-cli-") + "/ranking"
    assert cli.main(["run", "cohort_counts", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
