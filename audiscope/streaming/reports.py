"""Streaming reports over a tables folder.

Each function streams the table's Parquet file (or files) through the
streaming step until no input is left, then returns the result table.
Output and checkpoint folders are new folders below the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiscope.operators import models
from audiscope.plans.base import rule_set
from audiscope.plans.jobs import AudienceRun
from audiscope.session import scratch_path
from audiscope.sources.tables import COMMENTS, CSV_LINES, table_path
from audiscope.streaming import jobs
from audiscope.streaming.sources import comment_stream, csv_line_stream


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, f"stream-{name}")
    return f"{base}/out", f"{base}/checkpoint"


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_stream(spark, table_path(tables_dir, COMMENTS) + "*")


def streaming_comment_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned comments appended as they arrive, repeats of earlier rows dropped."""
    out, ckpt = _paths(spark, "cleaning")
    jobs.start_cleaning(_comments(spark, tables_dir), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def streaming_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running cleaned rows per cohort."""
    out, ckpt = _paths(spark, "cohorts")
    jobs.start_cohort_counts(_comments(spark, tables_dir), rule_set(spark, tables_dir), out, ckpt).awaitTermination()
    return jobs.cohort_counts_table(spark, out)


def streaming_creator_owner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running owner comments and owner commenters per creator."""
    out, ckpt = _paths(spark, "creators")
    jobs.start_creator_owner_counts(_comments(spark, tables_dir), rule_set(spark, tables_dir), out,
                                    ckpt).awaitTermination()
    return jobs.creator_owner_counts_table(spark, out)


def streaming_hourly_owner_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running comments and owner comments per hour of writing, late rows included."""
    out, ckpt = _paths(spark, "hourly")
    jobs.start_hourly_owner_comments(_comments(spark, tables_dir), rule_set(spark, tables_dir), out,
                                     ckpt).awaitTermination()
    return jobs.hourly_owner_comments_table(spark, out)


def streaming_watermarked_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts closed a day after the hour, later rows ignored."""
    out, ckpt = _paths(spark, "watermarked")
    jobs.start_watermarked_hourly_counts(_comments(spark, tables_dir), rule_set(spark, tables_dir), out,
                                         ckpt).awaitTermination()
    return spark.read.parquet(out)


def streaming_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of owner terms."""
    out, ckpt = _paths(spark, "terms")
    jobs.start_term_counts(_comments(spark, tables_dir), rule_set(spark, tables_dir), out, ckpt).awaitTermination()
    return jobs.term_counts_table(spark, out)


def streaming_unknown_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New unknown comments scored by the trained word vectors and boosted trees."""
    run = AudienceRun(spark, tables_dir)
    w2v, model = run.word_vectors(), run.model(models.BOOSTED_TREES)
    out, ckpt = _paths(spark, "scoring")
    jobs.start_unknown_scoring(_comments(spark, tables_dir), rule_set(spark, tables_dir), w2v, model, out,
                               ckpt).awaitTermination()
    return spark.read.parquet(out)


def streaming_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files ingested as they land: typed good records."""
    out, ckpt = _paths(spark, "csv")
    jobs.start_csv_ingest(csv_line_stream(spark, table_path(tables_dir, CSV_LINES) + "*"), out,
                          ckpt).awaitTermination()
    return jobs.csv_ingest_table(spark, out)
