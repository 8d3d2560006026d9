"""Reports and the ingest job over comment CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiscope.session import scratch_path
from audiscope.sources import csv_export
from audiscope.sources.tables import read_csv_lines


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record after each file's header, split into text fields."""
    return csv_export.scan(read_csv_lines(spark, tables_dir))


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types inferred from the header and values of the exports."""
    return csv_export.infer_schema(read_csv_lines(spark, tables_dir))


def csv_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, records, good records and rejects per reason."""
    lines = read_csv_lines(spark, tables_dir)
    return csv_export.quarantine_report(lines, csv_export.validated(lines))


def ingest_job(lines: DataFrame, out: str) -> DataFrame:
    """Parse and validate export lines; writes ``out/comments`` and ``out/quarantine``.

    Good records become typed rows; bad ones keep their file name, record
    number, raw text and reason.  Both tables are rewritten whole.
    """
    spark = lines.sparkSession
    checked = csv_export.validated(lines)
    csv_export.quarantined(checked).write.mode("overwrite").parquet(f"{out}/quarantine")
    csv_export.good_records(checked).write.mode("overwrite").parquet(f"{out}/comments")
    return spark.read.parquet(f"{out}/comments")


def csv_comment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed comment rows of the good records, written with their quarantine."""
    out = scratch_path(spark, "csv-ingest")
    return ingest_job(read_csv_lines(spark, tables_dir), out)
