"""Distributed ranks and running totals against a one-task window, and the
error bounds of the approximate operators against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from audiscope.operators import ordering, sketches, terms
from audiscope.plans import base, reports


def test_rank_equals_row_number_with_ties_and_nulls(spark):
    df = spark.createDataFrame([(k if k % 7 else None, (k * 37) % 11) for k in range(500)], "name int, n int")
    df = df.dropDuplicates(["name"])
    order = [F.desc("n"), F.asc_nulls_last("name")]
    got = {(r.name, r.rank) for r in ordering.with_rank(df, order, num_partitions=5).collect()}
    want = {(r.name, r.rank) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_running_total_matches_window(spark):
    df = spark.createDataFrame([(float(k % 97), k % 5) for k in range(2000)], "s double, v int")
    df = df.groupBy("s").agg(F.sum("v").alias("v"))
    got = {(r.s, r.t) for r in ordering.with_running_total(df, [F.col("s")], "v", "t", num_partitions=6).collect()}
    w = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {(r.s, r.t) for r in df.withColumn("t", F.sum("v").over(w)).collect()}
    assert got == want


@pytest.fixture(scope="module")
def owner_rows(spark, sf001):
    rows = base.labelled(spark, sf001, with_tokens=True).where(F.col("cohort") == "positive")
    return terms.with_terms(rows).persist()


def test_heavy_hitters_bounds(owner_rows):
    exact = {r.term: r.n for r in terms.term_frequency(owner_rows).collect()}
    total = sum(exact.values())
    got = {r.term: r.n_est for r in sketches.heavy_hitters(owner_rows.repartition(7)).collect()}
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in got
        if n < 0.0005 * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.0005 * total


def test_heavy_hitters_with_tiny_summary_still_bounded(spark):
    # A made-up skewed term stream: one term holds a third of all occurrences.
    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([([w],) for w in words], "terms array<string>").repartition(5)
    got = {r.term: r.n_est for r in sketches.heavy_hitters(df, support=0.01, error=0.005).collect()}
    assert abs(got["hot"] - 3000) <= 0.005 * len(words)


def test_approx_distinct_within_ten_percent(spark, sf001):
    approx = {r.creator_name: r for r in reports.approx_distinct_users_per_creator(spark, sf001).collect()}
    exact = {r.creator_name: r for r in reports.creator_owner_share(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for name, row in exact.items():
        for col in ("n_users", "n_positive_users"):
            e, a = row[col], approx[name][col]
            assert abs(a - e) <= max(1, 0.1 * e)


def test_quantiles_rank_error(spark, sf001):
    rows = base.labelled(spark, sf001, with_tokens=True).select("cohort", F.size("tokens").alias("n")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.cohort, []).append(r.n)
    for r in reports.approx_token_count_quantiles(spark, sf001).collect():
        values = sorted(by[r.cohort])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
