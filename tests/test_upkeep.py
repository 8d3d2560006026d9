"""Models on hidden rule words, on later months and on newly arrived comments.

All comments, scores and users written out here are made up for these tests.
"""

from __future__ import annotations

import random
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from audiscope.functions.rules import RuleSet
from audiscope.operators import audience, evaluation, incremental, models
from audiscope.plans import modelling
from audiscope.plans.jobs import AudienceRun

CUT = datetime(2020, 1, 1, tzinfo=timezone.utc)


def test_own_words_are_hidden(spark):
    rules = RuleSet("x", ("i have a dog", "my cat"), ("my", "have"))
    rows = spark.createDataFrame([(["i", "saw", "yummy", "behave", "cats", "dog", "a", "vet"],), ([],), (None,)], "t array<string>")
    assert [r[0] for r in rows.select(rules.without_own_words(F.col("t"))).collect()] == [["saw", "cats", "vet"], [], None]
    assert rows.select(RuleSet("none", (), ()).without_own_words(F.col("t"))).first()[0] == rows.first().t


def test_metrics_by_group_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(date(2020, m, 1), draw.randint(0, 1), draw.randint(0, 9) / 10) for m in (1, 2, 3) for _ in range(50 * m)]
    rows += [(date(2020, 4, 1), 1, 0.2), (date(2020, 5, 1), 0, 0.9), (date(2020, 5, 1), 0, 0.5)]
    found = evaluation.metrics_by_group(spark.createDataFrame(rows, "month date, label int, score double"), "month").collect()
    assert len(found) == 5
    for r in found:
        pos = [s for m, label, s in rows if m == r.month and label]
        neg = [s for m, label, s in rows if m == r.month and not label]
        tp, fp = sum(s > 0.5 for s in pos), sum(s > 0.5 for s in neg)
        assert (r.n_positive, r.n_negative, r.tp, r.fp) == (len(pos), len(neg), tp, fp)
        assert r.recall == (tp / len(pos) if pos else None) and r.precision == (tp / (tp + fp) if tp + fp else None)
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert r.auc == (pytest.approx(wins / (len(pos) * len(neg))) if pos and neg else None)


def test_creator_growth_by_hand(spark):
    old, new = datetime(2019, 5, 1, tzinfo=timezone.utc), datetime(2020, 5, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([("a", 1, old), ("a", 1, new), ("a", 2, new), ("a", 2, new), ("b", 1, new), (None, 1, CUT), (None, 3, old)],
                                 "creator_name string, userid bigint, ingested_at timestamp")
    assert {tuple(r) for r in audience.creator_growth(rows, CUT).collect()} == {("a", 4, 2, 1), ("b", 1, 1, 1), (None, 2, 2, 1)}


def test_digests_tell_rows_apart(spark):
    rows = [("a|1", 2, "x"), ("a", 1, "2|x"), (None, 1, "x"), ("-", 1, "x"), ("", 1, "x"), ("1:a", 1, "x"), ("a", 1, "")]
    frame = spark.createDataFrame(rows, "creator_name string, userid bigint, comment string")
    assert frame.select(incremental.row_digest()).distinct().count() == len(rows)


def test_hidden_words_leave_rows_and_labels(spark, sf0001):
    rows = modelling.rule_echo_audit(spark, sf0001).collect()
    assert {(r["view"], r.model) for r in rows} == {(v, m) for v in ("full", "hidden") for m in models.MODEL_NAMES}
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows}) == 1
    tokens = models.word_vectors(models.Word2VecModel.load(f"{AudienceRun(spark, sf0001).out}/hidden/word_vectors"))
    assert tokens.where("word LIKE '%my%' OR word IN ('dog', 'cat', 'i')").isEmpty()


def test_decay_covers_the_later_labelled_comments(spark, sf0001):
    months = modelling.model_decay_job(spark, sf0001)
    rows = spark.read.parquet(f"{sf0001}/video_comments.parquet").dropna(subset=["userid", "comment", "posted_at"])
    first = rows.groupBy("creator_name", "userid", "comment").agg(F.min("posted_at").alias("at")).where(F.col("at") >= F.lit(CUT))
    rules = AudienceRun(spark, sf0001).rules()
    text = F.lower("comment")
    wanted = first.groupBy(F.trunc("at", "month")).agg(F.count_if(rules.positive(text)), F.count_if(rules.negative(text)))
    assert {tuple(r) for r in months.select("month", "n_positive", "n_negative").collect()} == {tuple(r) for r in wanted.collect() if r[1] + r[2]}
    assert months.where("tp > n_positive OR fp > n_negative OR auc NOT BETWEEN 0 AND 1").isEmpty()
