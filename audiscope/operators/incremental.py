"""Insert-only maintenance of tables of cleaned comments.

Such a table stores each cleaned row with a SHA-256 of its stored triple
(``row_digest``).  New raw rows are merged by an anti-join on that digest, so
a merge reads 32 bytes of each stored row and none of its text.  Only rows
that no earlier row matches are appended; existing rows never change.
Merging the same rows twice adds nothing, so a merge that was cut short is
simply run again.  The table always equals a full clean of everything merged
so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.operators.cleaning import drop_null_rows

DIGEST = "row_digest"


def row_digest() -> Column:
    """SHA-256 of (creator_name, userid, comment) as stored; a null creator differs from every name."""
    # The length before the name keeps a name that holds the separator apart.
    creator = F.coalesce(F.concat(F.length("creator_name"), F.lit(":"), F.col("creator_name")), F.lit("-"))
    row = F.concat(creator, F.lit("|"), F.col("userid").cast("string"), F.lit("|"), F.col("comment"))
    return F.unhex(F.sha2(row.cast("binary"), 256))


def clean_with_digest(raw: DataFrame) -> DataFrame:
    """Cleaned comments: creator_name, userid, comment, row_digest and the first ingested_at of their repeats."""
    rows = drop_null_rows(raw).groupBy("creator_name", "userid", "comment").agg(F.min("ingested_at").alias("ingested_at"))
    return rows.withColumn(DIGEST, row_digest()).withColumn("comment", F.lower("comment"))


def not_stored(rows: DataFrame, path: str) -> DataFrame:
    """The ``rows`` whose digest the table at ``path`` does not hold."""
    return rows.join(rows.sparkSession.read.parquet(path).select(DIGEST), DIGEST, "left_anti").select(*rows.columns)


def append_rows(rows: DataFrame, path: str) -> int:
    """Append ``rows`` to the table at ``path``, which they may derive from; returns their number."""
    rows = rows.persist()
    try:
        added = rows.count()
        if added:
            rows.write.mode("append").parquet(path)
        return added
    finally:
        rows.unpersist()


def build_cleaned_table(raw: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table of ``raw`` to ``path`` (replacing it)."""
    clean_with_digest(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def merge_new_rows(spark: SparkSession, path: str, new_raw: DataFrame) -> int:
    """Append the cleaned rows of ``new_raw`` that ``path`` does not hold yet.

    Returns the number of rows appended.
    """
    return append_rows(not_stored(clean_with_digest(new_raw), path), path)
