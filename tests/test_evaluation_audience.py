"""Evaluation and audience operators on small made-up scored rows."""

from __future__ import annotations

import itertools

from audiscope.operators import audience, evaluation


def _scored(spark):
    # Made-up labels, scores and predictions with tied scores.
    rows = [(1, 0.9, 1.0), (1, 0.4, 0.0), (0, 0.4, 0.0), (0, 0.7, 1.0), (1, 0.7, 1.0), (0, 0.1, 0.0)]
    return spark.createDataFrame(rows, "label int, score double, prediction double")


def test_confusion_cells_sum_to_rows(spark):
    cm = evaluation.confusion_matrix(_scored(spark)).first()
    assert (cm.tp, cm.fp, cm.tn, cm.fn) == (2, 1, 2, 1)


def test_metrics_null_for_empty_divisor(spark):
    rows = spark.createDataFrame([(0, 0.1, 0.0), (0, 0.2, 0.0)], "label int, score double, prediction double")
    m = evaluation.classification_metrics(rows).first()
    assert m.accuracy == 1.0 and m.precision is None and m.recall is None


def test_exact_auc_equals_pair_count(spark):
    df = _scored(spark)
    rows = df.collect()
    pos = [r.score for r in rows if r.label == 1]
    neg = [r.score for r in rows if r.label == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    got = evaluation.roc_auc(df).first()
    assert (got.n_positive, got.n_negative) == (3, 3)
    assert abs(got.auc - wins / 9) < 1e-12


def test_auc_null_with_one_class(spark):
    rows = spark.createDataFrame([(1, 0.3, 0.0)], "label int, score double, prediction double")
    assert evaluation.roc_auc(rows).first().auc is None


def _labelled(spark):
    # Made-up labelled rows and unknown rows with predictions.
    labelled = spark.createDataFrame([
        ("A", 1, "my dog", "positive"), ("A", 1, "my dog", "positive"), ("B", 2, "hello", "negative"),
        (None, 3, "my cat", "positive"), ("B", 4, "i have a kitten", "unknown"), ("C", 4, "yummy", "unknown"),
        ("C", 5, "behave", "unknown"),
    ], "creator_name string, userid bigint, comment string, cohort string")
    scored = spark.createDataFrame([
        ("B", 4, "i have a kitten", 0.9, 1.0), ("C", 4, "yummy", 0.8, 1.0), ("C", 5, "behave", 0.2, 0.0),
    ], "creator_name string, userid bigint, comment string, score double, prediction double")
    return labelled, scored


def test_fraction_mixed_counts_rows(spark):
    labelled, scored = _labelled(spark)
    f = audience.audience_fraction(labelled, scored).first()
    assert (f.n_users, f.n_positive_users, f.n_predicted_rows, f.n_audience_users) == (5, 2, 2, 3)
    assert f.mixed_fraction == 0.8 and f.user_fraction == 0.6
    assert f.user_fraction <= f.mixed_fraction


def test_creator_rankings_keep_repeats_and_null_last(spark):
    labelled, scored = _labelled(spark)
    rows = audience.audience_rows(labelled, scored)
    assert rows.count() == 5
    ranked = [(r.rank, r.creator_name, r.n_comments) for r in audience.creator_comments(rows).orderBy("rank").collect()]
    assert ranked == [(1, "A", 2), (2, "B", 1), (3, "C", 1), (4, None, 1)]
    users = {r.userid: r for r in audience.audience_user_list(labelled, scored).collect()}
    assert users[4].n_predicted == 2 and users[4].n_creators == 2 and users[1].n_positive == 2
