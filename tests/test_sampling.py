"""Random draws: exact sizes, repeatable under any partitioning, disjoint splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from audiscope.operators import sampling
from audiscope.plans import base, reports

KEY = ("row_key", "creator_name", "userid", "comment")


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return base.cleaned(spark, sf001, with_row_key=True).persist()


def _rows(df):
    return sorted(map(tuple, df.select(*KEY).collect()))


@pytest.mark.parametrize("n", [0, 1, 500, 10_000_000])
def test_sample_has_exact_size(cleaned, n):
    total = cleaned.count()
    assert sampling.sample_rows(cleaned, n, key_cols=KEY).count() == min(n, total)


def test_sample_ignores_partitioning(cleaned):
    a = _rows(sampling.sample_rows(cleaned, 500, key_cols=KEY))
    b = _rows(sampling.sample_rows(cleaned.repartition(13), 500, key_cols=KEY))
    assert a == b


def test_sample_holds_the_smallest_draws(cleaned, monkeypatch):
    draw = sampling.draw(sampling.SEED, "sample", KEY)
    direct = _rows(cleaned.orderBy(draw, *[F.asc_nulls_first(c) for c in KEY]).limit(3000))
    assert direct == _rows(sampling.sample_rows(cleaned, 3000, key_cols=KEY))
    monkeypatch.setattr(sampling, "BUCKET_BITS", 6)
    bucketed = _rows(sampling.sample_rows(cleaned, 3000, key_cols=KEY))
    assert direct == bucketed


def test_bernoulli_share_within_four_sigma(cleaned):
    n = cleaned.count()
    kept = sampling.bernoulli_sample(cleaned, 0.35, key_cols=KEY).count()
    assert abs(kept - 0.35 * n) <= 4 * (0.35 * 0.65 * n) ** 0.5


def test_split_is_disjoint_complete_and_about_80_percent(spark, sf001):
    rows = reports.train_test_split(spark, sf001)
    total = rows.count()
    train = rows.where(F.col("split") == "train").count()
    assert rows.where(~F.col("split").isin("train", "test")).count() == 0
    assert abs(train - 0.8 * total) <= 4 * (0.16 * total) ** 0.5


def test_downsample_size_and_membership(spark, sf001):
    labelled = base.labelled(spark, sf001)
    p = labelled.where(F.col("cohort") == "positive").count()
    n = labelled.where(F.col("cohort") == "negative").count()
    got = reports.downsample_negatives(spark, sf001)
    assert got.count() == min(2 * p, n)
    negatives = labelled.where(F.col("cohort") == "negative").select("creator_name", "userid", "comment")
    assert got.exceptAll(negatives).count() == 0
