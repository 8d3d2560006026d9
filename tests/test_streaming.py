"""Streaming jobs give the batch results whatever the batch sizes, and a
restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from audiscope.operators import audience, cleaning, labelling, terms
from audiscope.plans import base
from audiscope.sources.tables import read_comments
from audiscope.streaming import jobs
from audiscope.streaming.sources import comment_stream
from tests.conftest import rows_of_spark, same_multiset


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """The smallest comments table cut into eight files in arrival order."""
    folder = tempfile.mkdtemp(prefix="audiscope-landing-")
    raw = read_comments(spark, sf0001)
    (raw.repartitionByRange(8, "ingested_at").sortWithinPartitions("ingested_at")
     .write.mode("overwrite").parquet(folder))
    return folder


@pytest.fixture(scope="module")
def rules(spark, sf0001):
    return base.rule_set(spark, sf0001)


def test_cleaning_equals_batch_clean_in_small_batches(spark, sf0001, landed):
    out = tempfile.mkdtemp(prefix="audiscope-out-")
    ckpt = tempfile.mkdtemp(prefix="audiscope-ckpt-")
    jobs.start_cleaning(comment_stream(spark, landed, 1), f"{out}/t", ckpt).awaitTermination()
    got = rows_of_spark(spark.read.parquet(f"{out}/t"))
    want = rows_of_spark(cleaning.clean_comments(read_comments(spark, sf0001)))
    assert same_multiset(got, want)


def test_counts_survive_a_restart(spark, sf0001, landed, rules):
    out = tempfile.mkdtemp(prefix="audiscope-out-") + "/counts"
    ckpt = tempfile.mkdtemp(prefix="audiscope-ckpt-")
    # First run: stop after three triggers; second run: continue from the checkpoint.
    q = jobs.start_cohort_counts(comment_stream(spark, landed, 1), rules, out, ckpt, once=False,
                                 processing_time="0 seconds")
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 2:
        q.awaitTermination(0.5)
    q.stop()
    jobs.start_cohort_counts(comment_stream(spark, landed, 3), rules, out, ckpt).awaitTermination()
    got = {r.cohort: r.n_rows for r in jobs.cohort_counts_table(spark, out).collect()}
    want = {r.cohort: r.n_rows for r in labelling.cohort_counts(base.labelled(spark, sf0001)).collect()}
    assert got == want


def test_creator_and_term_counts_equal_batch(spark, sf0001, landed, rules):
    tmp = tempfile.mkdtemp(prefix="audiscope-out-")
    jobs.start_creator_owner_counts(comment_stream(spark, landed, 3), rules, f"{tmp}/c", f"{tmp}/ck1") \
        .awaitTermination()
    jobs.start_term_counts(comment_stream(spark, landed, 2), rules, f"{tmp}/t", f"{tmp}/ck2").awaitTermination()
    labelled = base.labelled(spark, sf0001, with_tokens=True)
    got = rows_of_spark(jobs.creator_owner_counts_table(spark, f"{tmp}/c"))
    want = rows_of_spark(audience.rule_creator_ranking(labelled).select("creator_name", "n_comments", "n_users"))
    assert same_multiset(got, want)
    got = rows_of_spark(jobs.term_counts_table(spark, f"{tmp}/t"))
    want = rows_of_spark(terms.term_frequency(terms.with_terms(labelled.where(F.col("cohort") == "positive"))))
    assert same_multiset(got, want)


def test_hourly_counts_count_late_rows_once(spark, sf0001, landed, rules):
    tmp = tempfile.mkdtemp(prefix="audiscope-out-")
    jobs.start_hourly_owner_comments(comment_stream(spark, landed, 1), rules, f"{tmp}/h", f"{tmp}/ck") \
        .awaitTermination()
    got = rows_of_spark(jobs.hourly_owner_comments_table(spark, f"{tmp}/h"))
    raw = read_comments(spark, sf0001).where("userid IS NOT NULL AND comment IS NOT NULL AND posted_at IS NOT NULL")
    raw = raw.dropDuplicates(["creator_name", "userid", "comment", "posted_at"])
    want = rows_of_spark(raw.groupBy(F.window("posted_at", "1 hour").start.alias("w")).agg(
        F.count(F.lit(1)).cast("bigint"), F.count_if(rules.positive(F.lower("comment"))).cast("bigint")))
    assert same_multiset(got, want)


def test_unknown_scoring_equals_batch_scoring(spark, sf0001, landed, rules):
    from audiscope.operators import models
    from audiscope.plans.jobs import AudienceRun

    run = AudienceRun(spark, sf0001, out=tempfile.mkdtemp(prefix="audiscope-run-"))
    w2v, model = run.word_vectors(), run.model(models.BOOSTED_TREES)
    tmp = tempfile.mkdtemp(prefix="audiscope-out-")
    jobs.start_unknown_scoring(comment_stream(spark, landed, 2), rules, w2v, model, f"{tmp}/s", f"{tmp}/ck") \
        .awaitTermination()
    got = rows_of_spark(spark.read.parquet(f"{tmp}/s"))
    want = rows_of_spark(run.scored_unknown().select("creator_name", "userid", "comment", "score", "prediction"))
    assert len(got) == len(want) and same_multiset(got, want)


def test_csv_ingest_skips_files_seen_before(spark):
    from audiscope.sources.tables import CSV_LINE_SCHEMA
    from audiscope.streaming.sources import csv_line_stream

    # Made-up export files, each landed as its own Parquet file.
    files = {
        "e1.csv": ["creator_name,userid,comment", "A,1,one", 'B,2,"two\nlines"'],
        "e2.csv": ["creator_name,userid,comment", "C,x,bad id", "D,4,four"],
    }
    landing = tempfile.mkdtemp(prefix="audiscope-csv-landing-")
    for name, lines in files.items():
        rows = [(name, i + 1, line) for i, line in enumerate("\n".join(lines).split("\n"))]
        spark.createDataFrame(rows, CSV_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    tmp = tempfile.mkdtemp(prefix="audiscope-out-")
    jobs.start_csv_ingest(csv_line_stream(spark, landing, 1), f"{tmp}/o", f"{tmp}/ck").awaitTermination()
    # The same file lands again later; it must not be ingested twice.
    again = [("e1.csv", i + 1, line) for i, line in enumerate("\n".join(files["e1.csv"]).split("\n"))]
    spark.createDataFrame(again, CSV_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.start_csv_ingest(csv_line_stream(spark, landing, 1), f"{tmp}/o", f"{tmp}/ck").awaitTermination()
    good = sorted((r.file_name, r.record_no, r.userid) for r in jobs.csv_ingest_table(spark, f"{tmp}/o").collect())
    assert good == [("e1.csv", 1, 1), ("e1.csv", 2, 2), ("e2.csv", 2, 4)]
    bad = [(r.file_name, r.record_no, r.reason) for r in spark.read.parquet(f"{tmp}/o/quarantine").collect()]
    assert bad == [("e2.csv", 1, "bad_userid")]


def test_compacted_changelog_reads_the_same(spark, sf0001, landed, rules):
    tmp = tempfile.mkdtemp(prefix="audiscope-out-")
    jobs.start_term_counts(comment_stream(spark, landed, 1), rules, f"{tmp}/t", f"{tmp}/ck").awaitTermination()
    before = rows_of_spark(jobs.term_counts_table(spark, f"{tmp}/t"))
    jobs.compact(spark, f"{tmp}/t", ["term"], ["n"], f"{tmp}/snapshot")
    after = rows_of_spark(jobs.term_counts_table(spark, f"{tmp}/snapshot"))
    assert same_multiset(before, after)


def test_watermark_closes_hours_and_ignores_later_rows(spark, rules):
    from datetime import datetime, timedelta, timezone

    from audiscope.sources.tables import COMMENT_SCHEMA

    t0 = datetime(2020, 5, 1, 0, 0, tzinfo=timezone.utc)
    landing = tempfile.mkdtemp(prefix="audiscope-wm-landing-")

    def land(rows):
        data = [("A", u, text, t0 + posted, t0 + arrived) for u, text, posted, arrived in rows]
        spark.createDataFrame(data, COMMENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    # Made-up arrivals: hour 0 gets two comments, then event time moves 30 hours on.
    land([(1, "my dog naps", timedelta(minutes=5), timedelta(minutes=6)),
          (2, "nice clip", timedelta(minutes=20), timedelta(minutes=21))])
    land([(3, "great video", timedelta(hours=30), timedelta(hours=30))])
    # Spark judges lateness by the watermark of the batch before, so one more
    # batch passes before the late row lands.
    land([(6, "cute", timedelta(hours=31), timedelta(hours=31))])
    # A row for hour 0 that arrives after the hour closed, then one more to move time on.
    land([(4, "my cat", timedelta(minutes=30), timedelta(hours=31))])
    land([(5, "wow", timedelta(hours=60), timedelta(hours=60))])
    tmp = tempfile.mkdtemp(prefix="audiscope-out-")
    jobs.start_watermarked_hourly_counts(comment_stream(spark, landing, 1), rules, f"{tmp}/w", f"{tmp}/ck") \
        .awaitTermination()
    got = {r.window_start.replace(tzinfo=timezone.utc) if r.window_start.tzinfo is None else r.window_start:
           (r.n_comments, r.n_positive) for r in spark.read.parquet(f"{tmp}/w").collect()}
    hour0 = [v for k, v in got.items() if k.astimezone(timezone.utc) == t0]
    assert hour0 == [(2, 1)]


def test_hot_group_of_copies_is_cleaned_exactly(spark):
    from datetime import datetime, timedelta, timezone

    from audiscope.sources.tables import COMMENT_SCHEMA

    # Made-up stream: a third of all rows are copies of one comment.
    t0 = datetime(2020, 6, 1, tzinfo=timezone.utc)
    rows = [("Hot", 1, "My Dog!", t0, t0 + timedelta(seconds=i)) for i in range(300)]
    rows += [("C", i, f"comment {i % 500}", t0, t0 + timedelta(seconds=i)) for i in range(600)]
    landing = tempfile.mkdtemp(prefix="audiscope-hot-landing-")
    spark.createDataFrame(rows, COMMENT_SCHEMA).repartition(3).write.mode("overwrite").parquet(landing)
    tmp = tempfile.mkdtemp(prefix="audiscope-out-")
    jobs.start_cleaning(comment_stream(spark, landing, 1), f"{tmp}/t", f"{tmp}/ck").awaitTermination()
    got = rows_of_spark(spark.read.parquet(f"{tmp}/t"))
    want = rows_of_spark(cleaning.clean_comments(spark.createDataFrame(rows, COMMENT_SCHEMA)))
    assert len(got) == 601 and same_multiset(got, want)
