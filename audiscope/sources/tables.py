"""Readers of the job's input tables.

Each reader takes the folder that holds the tables, so one code path serves
any copy of the data.  Tables are Parquet, so filters and column selections
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMENTS = "video_comments"
RULES = "audience_rules"
CSV_LINES = "comment_csv_lines"
VIDEOS = "comment_videos"

COMMENT_SCHEMA = ("creator_name string, userid bigint, comment string, "
                  "posted_at timestamp, ingested_at timestamp")
RULE_SCHEMA = "rule_set string, kind string, phrase string"
VIDEO_SCHEMA = "video_id bigint, userid bigint, posted_at timestamp"
CSV_LINE_SCHEMA = "file_name string, line_no bigint, line string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """A table of the folder; with ``schema`` the footers are not read to infer one."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(tables_dir, name))


def table_state(spark: SparkSession, tables_dir: str, name: str) -> list[tuple]:
    """A digest of the table's files (paths, sizes, times): it changes whenever they do.  Their contents are not read."""
    files = spark.read.format("binaryFile").load(table_path(tables_dir, name))
    digest = F.xxhash64("path", "length", "modificationTime")
    return [tuple(r) for r in files.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum("length")).collect()]


def read_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments: creator_name, userid, comment, posted_at, ingested_at."""
    return read_table(spark, tables_dir, COMMENTS, COMMENT_SCHEMA)


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase rules: rule_set, kind ('owner' or 'exclude'), phrase."""
    return read_table(spark, tables_dir, RULES, RULE_SCHEMA)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of CSV export files: file_name, line_no, line."""
    return read_table(spark, tables_dir, CSV_LINES, CSV_LINE_SCHEMA)


def read_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The video each comment was left on: video_id, userid, posted_at."""
    return read_table(spark, tables_dir, VIDEOS, VIDEO_SCHEMA)
