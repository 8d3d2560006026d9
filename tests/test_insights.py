"""Whole commenters, tuned models, topics, phrases and videos: hand-worked rows and the laws of their results.

All comments, scores and users are made up for these tests.
"""

from __future__ import annotations

import math
import random
import tempfile
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiscope import config
from audiscope.functions.rules import RuleSet
from audiscope.functions.text import stop_words
from audiscope.operators import audience, similar_terms, term_changes, terms
from audiscope.plans import modelling
from audiscope.plans.jobs import AudienceRun


def test_phrase_candidates_by_hand(spark):
    rows = spark.createDataFrame([
        (1, ["my", "husky", "my", "husky"], 1.0), (1, ["my", "husky"], 0.0), (2, ["have", "my", "husky"], 1.0),
        (3, ["my"], 1.0), (3, [], 1.0), (4, ["not", "mine"], 0.0)], "userid bigint, tokens array<string>, prediction double")
    found = terms.phrase_candidates(rows, RuleSet("x", ("my dog",), ("have", "my", "my dog")))
    assert {tuple(r) for r in found.collect()} == {("my husky", 3, 2, 2, 2 / 3), ("have my", 1, 1, 1, 1.0)}
    assert terms.phrase_candidates(rows, RuleSet("x", (), ())).isEmpty()


def test_video_audience_by_hand(spark):
    at = [datetime(2020, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)]
    comments = spark.createDataFrame([
        (1, at[0], True, True), (1, at[0], False, False), (1, at[1], False, False), (2, at[0], False, True),
        (2, at[0], False, True), (3, None, True, True), (4, at[2], True, True)],
        "userid bigint, posted_at timestamp, positive boolean, audience boolean")
    videos = spark.createDataFrame([
        (7, 1, at[0]), (7, 1, at[1]), (7, 2, at[0]), (7, 2, at[0]), (8, 1, at[1]), (8, 3, None), (8, None, at[0]), (9, 5, at[0])],
        "video_id bigint, userid bigint, posted_at timestamp")
    found = audience.video_audience(comments, videos)
    assert {tuple(r) for r in found.collect()} == {(7, 2, 1, 2, 1.0), (8, 1, 0, 0, 0.0)}


def test_videos_count_the_commenters_of_the_tables(spark, sf0001):
    videos = modelling.video_audience_job(spark, sf0001)
    labelled = modelling.comment_labelling_job(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/video_comments.parquet").where("comment IS NOT NULL")
    flagged = raw.join(labelled.select(F.col("comment").alias("_text"), "is_positive").distinct(), F.lower("comment") == F.col("_text"))
    wanted = (flagged.join(spark.read.parquet(f"{sf0001}/comment_videos.parquet"), ["userid", "posted_at"]).groupBy("video_id")
              .agg(F.count_distinct("userid"), F.count_distinct(F.when(F.col("is_positive"), F.col("userid")))))
    got = videos.select("video_id", "n_users", "n_positive_users")
    assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
    assert videos.where("n_positive_users > n_audience_users OR n_audience_users > n_users").isEmpty()


def test_owner_topics_list_every_owner_term(spark, sf0001):
    found = modelling.owner_topics_job(spark, sf0001)
    listed = modelling.owner_terms_job(spark, sf0001).select("term")
    for row in found.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"), F.min("weight").alias("least")).collect():
        assert row.n == listed.count() and row.w == pytest.approx(1, abs=1e-6) and row.least >= 0
    assert found.select("topic").distinct().count() == config.TOPICS
    assert found.select("term").distinct().exceptAll(listed).isEmpty()
    assert found.where(F.col("term").isin(stop_words())).isEmpty()


def test_tuning_keeps_its_laws(spark, sf0001):
    rows = modelling.model_tuning_job(spark, sf0001).collect()
    for name, settings in config.TUNING_SETTINGS.items():
        own = [r for r in rows if r.model == name]
        assert len(own) == len(settings) == len({r.setting for r in own})
        assert sum(r.is_default for r in own) == sum(r.is_best for r in own) == 1
        assert all(0 <= r.auc <= 1 for r in own)
        assert next(r.auc for r in own if r.is_best) == max(r.auc for r in own)
    run = AudienceRun(spark, sf0001)
    metrics = spark.read.parquet(f"{run.out}/tuning/metrics").collect()
    assert {r.model for r in metrics} == set(config.TUNING_SETTINGS)
    assert {r.tp + r.fp + r.tn + r.fn for r in metrics} == {run.split()[1].count()}


def test_term_weights_by_hand(spark):
    counts = spark.createDataFrame([("b", 4), ("a", 4), ("c", 8), ("d", 1)], "term string, n bigint")
    assert [tuple(r) for r in terms.term_weights(counts, 3).orderBy("term").collect()] == [("a", 4, 0.5), ("b", 4, 0.5), ("c", 8, 1.0)]
    assert [r.term for r in terms.term_weights(counts, 2).orderBy("term").collect()] == ["a", "c"]
    assert terms.term_weights(counts.limit(0)).isEmpty()


def test_reach_plan_is_greedy_within_its_tolerance(spark):
    draw = random.Random(3)
    fans = {f"c{i}": set(draw.sample(range(600), 200 // (i + 1) + 3)) for i in range(40)}
    # Two creators with nearly the same followers: the second one is not worth a booking.
    fans["twin"] = set(list(fans["c0"])[:195])
    rows = [(c, u) for c, users in fans.items() for u in users] * 2 + [(None, 9999)]
    plan = audience.reach_plan(spark.createDataFrame(rows, "creator_name string, userid bigint"), tried=7).collect()
    size, reached = len(set().union(*fans.values())), set()
    for place, r in enumerate(sorted(plan, key=lambda r: r["rank"]), 1):
        assert len(reached) < size / 2
        gain = len(fans[r.creator_name] - reached)
        assert gain >= 0.9 * max(len(users - reached) for users in fans.values())
        reached |= fans[r.creator_name]
        assert (r["rank"], r.n_users, r.n_new_users, r.n_reached_users) == (place, len(fans[r.creator_name]), gain, len(reached))
        assert r.share == pytest.approx(len(reached) / size)
    assert len(reached) >= size / 2 and "twin" not in {r.creator_name for r in plan[1:]}
    assert audience.reach_plan(spark.createDataFrame([], "creator_name string, userid bigint")).isEmpty()


def plain_changes(holding, rows, months):
    """Changes of one term, from the definition."""
    best = (0.0, None)
    for m in range(1, len(rows)):
        strength = 0.0
        for part in (slice(0, m), slice(m, None)):
            for n, total in ((sum(holding[part]), sum(holding)), (sum(rows[part]) - sum(holding[part]), sum(rows) - sum(holding))):
                strength += 2 * n * math.log(n / (total * sum(rows[part]) / sum(rows))) if n else 0
        if strength > best[0] + 1e-9:
            best = (strength, m)
    strength, m = best
    if strength < 10:
        return []
    change = (months[m], sum(holding[:m]) / sum(rows[:m]), sum(holding[m:]) / sum(rows[m:]), strength)
    return plain_changes(holding[:m], rows[:m], months[:m]) + [change] + plain_changes(holding[m:], rows[m:], months[m:])


def test_term_changes_equal_brute_force(spark):
    draw = random.Random(8)
    months = [date(2019 + m // 12, m % 12 + 1, 1) for m in range(20) if m != 7]
    chance = {"steady": lambda m: 0.3, "rising": lambda m: 0.05 + 0.5 * (m > 11), "fad": lambda m: 0.4 * (5 <= m < 9), "rare": lambda m: 0.01}
    rows = [(month, [t for t, p in chance.items() if draw.random() < p(m)] * 2) for m, month in enumerate(months)
            for _ in range(draw.randint(20, 60))]
    found = term_changes.term_changes(spark.createDataFrame(rows, "month date, terms array<string>")).collect()
    wanted = []
    for term in chance:
        totals = [sum(r[0] == m for r in rows) for m in months]
        wanted += [(term, *c) for c in plain_changes([sum(r[0] == m and term in r[1] for r in rows) for m in months], totals, months)]
    assert {r.term for r in found} == {"rising", "fad"} and len(found) == len(wanted)
    for got, want in zip(sorted(map(tuple, found)), sorted(wanted)):
        assert got[:2] == want[:2] and got[2:] == pytest.approx(want[2:])
    assert term_changes.term_changes(spark.createDataFrame([], "month date, terms array<string>")).isEmpty()


def test_similar_terms_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    names = [f"t{i}" for i in range(120)] + ["é", "zero", "nil"]
    vectors = {n: draw.normal(size=5).round(1).tolist() for n in names} | {"zero": [0.0] * 5, "nil": [0.0] * 5}
    frame = spark.createDataFrame(list(vectors.items()), "term string, vector array<double>")
    rows = similar_terms.similar_terms(frame, k=4).collect()
    assert len(rows) == 4 * len(names)
    for name in names:
        def alike(other):
            a, b = np.array(vectors[name]), np.array(vectors[other])
            return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) if a.any() and b.any() else 0.0

        best = sorted((alike(o) for o in names if o != name), reverse=True)[:4]
        own = sorted((r for r in rows if r.term == name), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4] and len({r.similar_term for r in own} - {name}) == 4
        assert [r.similarity for r in own] == pytest.approx(best, abs=1e-12)
        assert all(r.similarity == pytest.approx(alike(r.similar_term), abs=1e-12) for r in own)
    assert similar_terms.similar_terms(frame.limit(1)).isEmpty() and similar_terms.similar_terms(frame.limit(3)).count() == 6


def test_pets_of_the_whole_audience(spark, sf0001):
    rows = modelling.pet_type_audience_job(spark, sf0001)
    run = AudienceRun(spark, sf0001)
    users = run.audience_users().select("userid")
    assert rows.count() == users.count() and rows.select("userid").exceptAll(users).isEmpty()
    assert rows.where("pet <> CASE WHEN says_dog AND says_cat THEN 'both' WHEN says_dog THEN 'dog' WHEN says_cat THEN 'cat' "
                      "WHEN dog_score > 0.5 THEN 'dog' ELSE 'cat' END").isEmpty()
    assert rows.where("says_dog").count() > 0 and rows.where("says_cat").count() > 0
    assert spark.read.parquet(f"{run.out}/{run.scorer}/pets/metrics").count() == 1
    near = modelling.similar_owner_terms(spark, sf0001)
    assert near.select("term").distinct().count() * 10 == near.count()
