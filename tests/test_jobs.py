"""The chained jobs on made-up tables: written outputs, reuse and failures."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from audiscope.operators import incremental
from audiscope.plans import jobs, modelling
from audiscope.sources.tables import read_comments
from tests.fixtures import EDGE_COMMENTS, comments_df, rules_df, write_tables


def test_training_set_fails_naming_the_missing_class(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="audiscope-tables-"),
                          comments=comments_df(spark, [r for r in EDGE_COMMENTS if r[3] in ("negative", "unknown")]))
    run = jobs.AudienceRun(spark, folder, out=tempfile.mkdtemp(prefix="audiscope-run-"))
    with pytest.raises(ValueError, match="positive"):
        run.training_set()


def test_cleaning_job_writes_profile_and_table(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="audiscope-tables-"))
    run = jobs.AudienceRun(spark, folder, out=tempfile.mkdtemp(prefix="audiscope-run-"))
    assert run.cleaned().count() == 11
    profile = {r.column_name: r.n_null for r in run.raw_profile().collect()}
    assert profile == {"creator_name": 1, "userid": 1, "comment": 1, "posted_at": 0, "ingested_at": 0}
    labelled = run.labelled()
    assert labelled.where(F.col("is_positive") & F.col("is_negative")).count() == 0


def test_incremental_merge_is_insert_only_and_idempotent(spark, sf001):
    raw = read_comments(spark, sf001)
    path = tempfile.mkdtemp(prefix="audiscope-inc-") + "/cleaned"
    old = raw.where(F.col("ingested_at") < F.lit("2020-01-01T00:00:00Z").cast("timestamp"))
    new = raw.exceptAll(old)
    incremental.build_cleaned_table(old, path)
    before = spark.read.parquet(path).count()
    added = incremental.merge_new_rows(spark, path, new)
    assert added > 0 and spark.read.parquet(path).count() == before + added
    assert incremental.merge_new_rows(spark, path, new) == 0
    merged = spark.read.parquet(path).select("creator_name", "userid", "comment")
    full = modelling.comment_cleaning_job(spark, sf001)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_long_phrase_lists_match_like_short_ones(spark):
    from audiscope.functions.rules import contains_any

    phrases = [f"phrase {i}." for i in range(6000)]
    rows = spark.createDataFrame([("has phrase 5999. in it",), ("has none",), (None,)], "text string")
    assert [r[0] for r in rows.select(contains_any(F.col("text"), phrases)).collect()] == [True, False, None]


def test_changed_inputs_give_fresh_results(spark):
    out = tempfile.mkdtemp(prefix="audiscope-run-")
    folder = write_tables(spark, tempfile.mkdtemp(prefix="audiscope-tables-"))
    first = jobs.AudienceRun(spark, folder, out=out)
    assert first.cleaned().count() == 11
    assert jobs.AudienceRun(spark, folder, out=out).out == first.out
    later = comments_df(spark, EDGE_COMMENTS).withColumn("comment", F.concat(F.lit("later "), "comment"))
    later.write.mode("append").parquet(f"{folder}/video_comments.parquet")
    appended = jobs.AudienceRun(spark, folder, out=out)
    assert appended.cleaned().count() > 11
    owners = appended.labelled().where("is_positive").count()
    more = spark.createDataFrame([("pets", "owner", "later")], "rule_set string, kind string, phrase string")
    more.write.mode("append").parquet(f"{folder}/audience_rules.parquet")
    assert jobs.AudienceRun(spark, folder, out=out).labelled().where("is_positive").count() > owners
    other = write_tables(spark, tempfile.mkdtemp(prefix="audiscope-tables-"))
    assert jobs.AudienceRun(spark, other, out=out).cleaned().count() == 11


def test_whole_job_obeys_its_laws(spark, sf0001):
    from audiscope.functions.text import stop_words

    run = jobs.AudienceRun(spark, sf0001, out=tempfile.mkdtemp(prefix="audiscope-run-"))
    metrics = run.model_metrics().collect()
    assert sorted(r.model for r in metrics) == ["boosted_trees", "logistic", "random_forest"]
    test_rows = run.split()[1].count()
    assert all(r.tp + r.fp + r.tn + r.fn == test_rows for r in metrics)
    f = run.owner_fraction().first()
    assert f.n_positive_users <= f.n_audience_users <= f.n_users
    assert run.audience_users().count() == f.n_audience_users
    scored = run.scored_unknown()
    assert scored.count() == run.labelled().where(F.col("cohort") == "unknown").count()
    predicted = scored.where(F.col("prediction") == 1.0).count()
    positives = run.labelled().where(F.col("is_positive")).count()
    creators = run.owner_creators()
    assert creators.agg(F.sum("n_comments")).first()[0] == positives + predicted
    ranks = [r.rank for r in creators.collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    listed = set(stop_words())
    assert not any(r.term in listed for r in run.owner_terms().collect())


def test_fraction_by_model_rule_set_and_from_csv(spark, sf0001):
    by_model = {r.model: r for r in modelling.owner_fraction_by_model(spark, sf0001).collect()}
    assert sorted(by_model) == ["boosted_trees", "logistic", "random_forest"]
    chosen = modelling.owner_fraction_job(spark, sf0001).first()
    assert by_model["boosted_trees"][1:] == tuple(chosen)
    by_rules = {r.rule_set: r for r in modelling.owner_share_by_rule_set(spark, sf0001).collect()}
    assert by_rules["pets"][1:3] == tuple(chosen)[:2] and len(by_rules) > 1
    assert all(r.n_users == chosen.n_users and r.n_positive_users <= (r.n_audience_users or r.n_users)
               for r in by_rules.values())
    row = modelling.csv_owner_audience_job(spark, sf0001).first()
    assert 0 < row.n_cleaned <= row.n_records and row.n_positive_users <= row.n_audience_users <= row.n_users


def test_phrases_match_their_hit_counts(spark, sf0001):
    from audiscope.plans import reports

    audit = {r.phrase: r for r in modelling.phrase_precision_audit(spark, sf0001).collect()}
    assert {p: r.n_rows for p, r in audit.items()} == {
        r.phrase: r.n_rows for r in reports.phrase_hit_counts(spark, sf0001).collect()}
    assert all(r.n_predicted <= r.n_rows for r in audit.values())


def test_phrase_precision_and_audience_overlap_by_hand(spark):
    from audiscope.functions.rules import RuleSet
    from audiscope.operators import audience, labelling

    # Made-up scores and comments.
    scored = spark.createDataFrame([("my cat and my dog", 0.9), ("my cat", 0.5), ("none", 0.9)], "comment string, score double")
    got = {tuple(r) for r in labelling.phrase_precision(scored, RuleSet("x", ("my cat", "my dog", "my fox"), ())).collect()}
    assert got == {("my cat", 2, 1, 0.5), ("my dog", 1, 1, 1.0), ("my fox", 0, 0, None)}
    rows = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 1), ("B", 3), ("C", 2), (None, 1)],
                                 "creator_name string, userid bigint")
    owners = rows.where("creator_name IS NULL OR creator_name = 'A'")
    got = {tuple(r) for r in audience.audience_overlap(rows, owners).collect()}
    assert got == {("A", "B", 2, 1, 0.5), ("A", "C", 2, 1, 0.5)}


def test_reports_on_empty_comments(spark):
    from audiscope.plans import reports

    folder = write_tables(spark, tempfile.mkdtemp(prefix="audiscope-tables-"), comments=comments_df(spark, []))
    assert {r.cohort: r.n_rows for r in reports.cohort_counts(spark, folder).collect()} == {
        "positive": 0, "negative": 0, "unknown": 0}
    users = reports.distinct_users(spark, folder).first()
    assert users.n_users == 0 and users.positive_user_share is None
    assert reports.rule_creator_ranking(spark, folder).count() == 0
    assert reports.top_terms(spark, folder).count() == 0
    assert reports.sample_rows(spark, folder).count() == 0
    assert reports.downsample_negatives(spark, folder).count() == 0
    counts = reports.row_counts(spark, folder).first()
    assert (counts.n_raw, counts.n_non_null, counts.n_clean) == (0, 0, 0)
    for name in ("approx_top_terms", "creator_top_terms", "owner_term_lift", "approx_token_count_quantiles",
                 "approx_distinct_users_per_creator", "phrase_hit_counts"):
        rows = getattr(reports, name)(spark, folder).collect()
        assert all(getattr(r, "n_rows", 0) == 0 for r in rows), name
    assert reports.comment_length_profile(spark, folder).where("n_rows > 0 OR avg_tokens IS NOT NULL").count() == 0
