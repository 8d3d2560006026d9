"""Cleaning and profiling of raw comments.

Cleaning keeps rows that have a user and a text, removes exact repeats of
(creator_name, userid, comment) as stored, and only then lower-cases the
text.  So two comments that differ only in case both survive and look the
same afterwards.  Deduplication is an aggregation, so Spark combines repeats
inside each task before the shuffle; a comment repeated millions of times
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("creator_name", "userid", "comment")
REQUIRED = ("userid", "comment")


def _not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_null_rows(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Rows whose ``required`` columns are all non-null; empty strings stay."""
    return df.where(_not_null(required))


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct value of ``subset`` (all columns by default); null equals null."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def lowercase_text(df: DataFrame, col: str = "comment") -> DataFrame:
    """Lower-case one text column in place, trimming nothing."""
    return df.withColumn(col, F.lower(F.col(col)))


def clean_comments(raw: DataFrame, with_row_key: bool = False, earliest: str | None = None) -> DataFrame:
    """Cleaned comments: creator_name, userid, comment (lower-cased).

    With ``with_row_key`` a ``row_key`` column is added: a 64-bit hash of the
    stored triple taken before lower-casing, so rows that became equal by
    lower-casing still differ in it.  Random draws use it.  ``earliest``
    names a time column to keep: each row gets the first time of its repeats.
    """
    if earliest:
        kept = drop_null_rows(raw.select(*KEY, earliest)).groupBy(*KEY).agg(F.min(earliest).alias(earliest))
    else:
        kept = drop_null_rows(raw.select(*KEY)).dropDuplicates(list(KEY))
    if with_row_key:
        kept = kept.withColumn("row_key", F.xxhash64(*KEY))
    return lowercase_text(kept)


def row_counts(raw: DataFrame) -> DataFrame:
    """One row: n_raw, n_non_null and n_clean.

    The counts cascade: rows are first grouped by the stored triple (which
    combines repeats before the shuffle) and then summed, so no distinct
    count has to be expanded.
    """
    non_null = _not_null(REQUIRED)
    per_triple = (raw.select(*KEY, non_null.alias("_kept"))
                  .groupBy(*KEY, "_kept").agg(F.count(F.lit(1)).alias("_n")))
    return per_triple.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_raw"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_non_null"),
        F.count_if(F.col("_kept")).cast("bigint").alias("n_clean"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, n_null, n_rows, in one pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_null_{i}").cast("bigint").alias("n_null"),
                 F.col("_rows").cast("bigint").alias("n_rows"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """How much repetition rows with a user and a text hold.

    n_rows, n_exact_extra (rows beyond distinct five-column rows),
    n_triple_extra (rows beyond distinct stored triples) and n_case_extra
    (distinct triples beyond distinct lower-cased triples).  Each level is an
    aggregation of the previous one, so every shuffle carries fewer rows.
    """
    cols = raw.columns
    rows = drop_null_rows(raw)
    full = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    triples = full.groupBy(*KEY).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_n_full"))
    lowered = (triples.groupBy("creator_name", "userid", F.lower("comment").alias("_lower"))
               .agg(F.sum("_n").alias("_n"), F.sum("_n_full").alias("_n_full"),
                    F.count(F.lit(1)).alias("_n_triples")))
    totals = lowered.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("_n_full"), F.lit(0)).alias("_full"),
        F.coalesce(F.sum("_n_triples"), F.lit(0)).alias("_triples"),
        F.count(F.lit(1)).alias("_lowered"),
    )
    return totals.select(
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") - F.col("_full")).cast("bigint").alias("n_exact_extra"),
        (F.col("n_rows") - F.col("_triples")).cast("bigint").alias("n_triple_extra"),
        (F.col("_triples") - F.col("_lowered")).cast("bigint").alias("n_case_extra"),
    )


# Delay buckets of late_arrival_profile: name and upper bound in seconds.
DELAY_BUCKETS = (
    ("under_1h", 3600),
    ("1h_to_1d", 86400),
    ("1d_to_7d", 7 * 86400),
    ("7d_to_30d", 30 * 86400),
    ("over_30d", None),
)
UNKNOWN_DELAY = "unknown"


def late_arrival_profile(raw: DataFrame, event_col: str = "posted_at",
                         arrival_col: str = "ingested_at") -> DataFrame:
    """Rows per delay bucket between writing and arrival, all buckets present.

    Delays are computed in exact microseconds; max_delay_seconds rounds the
    largest delay of a bucket down to whole seconds.
    """
    delay = F.unix_micros(F.col(arrival_col)) - F.unix_micros(F.col(event_col))
    bucket = F.when(F.col(event_col).isNull(), F.lit(UNKNOWN_DELAY))
    for name, bound in DELAY_BUCKETS:
        bucket = bucket.when(delay < F.lit(bound * 1_000_000), F.lit(name)) if bound else bucket.otherwise(F.lit(name))
    counts = (raw.select(bucket.alias("bucket"), delay.alias("_delay"))
              .groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_delay").alias("_max")))
    names = [UNKNOWN_DELAY] + [name for name, _ in DELAY_BUCKETS]
    spark = raw.sparkSession
    grid = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "_order int, bucket string")
    return (grid.join(F.broadcast(counts), "bucket", "left")
            .select(
                "bucket",
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.when(F.col("bucket") != UNKNOWN_DELAY,
                       F.floor(F.col("_max") / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
                "_order")
            .orderBy("_order").drop("_order"))
