"""Plan shape: no Python evaluation, no cross joins, pruned scans."""

from __future__ import annotations

import pytest

from audiscope.plans import reports, sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in sql.names() if hasattr(reports, n)])
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.cohort_counts(spark, sf0001))
    assert "ReadSchema: struct<creator_name:string,userid:bigint,comment:string>" in plan
    plan = _plan(reports.monthly_owner_user_share(spark, sf0001))
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(posted_at)" in plan


def test_per_creator_top_terms_is_limited_before_the_shuffle(spark, sf0001):
    plan = reports.creator_top_terms(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
