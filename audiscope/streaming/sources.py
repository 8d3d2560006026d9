"""Streaming readers of landed Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiscope.sources.tables import COMMENT_SCHEMA, CSV_LINE_SCHEMA


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files below ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def comment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw comments as they land."""
    return parquet_stream(spark, path, COMMENT_SCHEMA, max_files_per_trigger)


def csv_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of CSV export files as they land; each landed file holds whole exports."""
    return parquet_stream(spark, path, CSV_LINE_SCHEMA, max_files_per_trigger)
