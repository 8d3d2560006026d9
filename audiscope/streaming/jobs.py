"""Streaming versions of the cleaning, labelling, counting and scoring steps.

Repeats are removed over the whole stream with a keyed state store
(RocksDB is recommended for large state: set
``spark.sql.streaming.stateStore.providerClass`` before the first run).
Running counts are streaming aggregations in update mode: each micro-batch
writes the keys it changed to ``<out>/batch=<id>`` (overwritten when a
batch is replayed, so a restart neither loses nor repeats rows), and
``latest`` reads the newest value of every key.  The changelog grows by the
keys each batch touches; ``compact`` folds it into one snapshot batch for
long-running streams.  Append-only results go to a Parquet file sink, which
commits each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audiscope.functions.rules import COHORTS, POSITIVE, UNKNOWN, RuleSet
from audiscope.functions.text import stop_words, tokenize, without_stop_words
from audiscope.operators import models
from audiscope.sources import csv_export

KEY = ("creator_name", "userid", "comment")


def _start(writer, checkpoint: str, once: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def changelog_sink(out: str):
    """A foreachBatch function that writes a batch's changed keys to ``out/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def latest(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest value of every key in a changelog written by ``changelog_sink``."""
    log = spark.read.parquet(out)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def compact(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str], into: str) -> DataFrame:
    """Write the newest value of every key of changelog ``out`` to ``into`` as one batch.

    The snapshot keeps the highest batch id, so it can replace the changelog
    for readers; the changelog itself is left as it is.
    """
    log = spark.read.parquet(out)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch"), F.col("batch")).alias("_v"))
    snapshot = newest.select(*keys, *[F.col("_v")[v].alias(v) for v in values], F.col("_v")["batch"].alias("batch"))
    snapshot.write.mode("overwrite").partitionBy("batch").parquet(into)
    return spark.read.parquet(into)


# Transformations ---------------------------------------------------------------

# Salts of the first dedup stage: copies of one row are spread over this many
# tasks before the exact dedup sees at most this many of them.
SPREAD = 16


def dedup_stream(rows: DataFrame, keys: Sequence[str], spread: int | None = SPREAD) -> DataFrame:
    """The first row of every key over the whole stream.

    A streaming dedup cannot combine copies inside a task before its shuffle,
    so a group of copies holding a large share of a batch would land on one
    task.  With ``spread`` a first dedup on (key, random salt) splits such a
    group over ``spread`` tasks and passes at most ``spread`` copies of a key
    to the exact dedup on the key.  The result is the same; the price is a
    second keyed state.
    """
    if spread and spread > 1:
        salted = rows.withColumn("_salt", (F.rand() * spread).cast("int"))
        rows = salted.dropDuplicates([*keys, "_salt"]).drop("_salt")
    return rows.dropDuplicates(list(keys))


def cleaned_stream(stream: DataFrame, spread: int | None = SPREAD) -> DataFrame:
    """Rows with a user and a text, the first of each stored triple, lower-cased."""
    kept = stream.select(*KEY).where(F.col("userid").isNotNull() & F.col("comment").isNotNull())
    return dedup_stream(kept, KEY, spread).withColumn("comment", F.lower("comment"))


def labelled_stream(stream: DataFrame, rules: RuleSet) -> DataFrame:
    rows = cleaned_stream(stream)
    return rows.withColumn("cohort", rules.cohort(F.col("comment")))


# Queries -----------------------------------------------------------------------

def start_cleaning(stream: DataFrame, out: str, checkpoint: str, once: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Append cleaned rows to the Parquet table ``out``."""
    writer = cleaned_stream(stream).writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, once, processing_time)


def start_cohort_counts(stream: DataFrame, rules: RuleSet, out: str, checkpoint: str, once: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Running cleaned rows per cohort; read with ``cohort_counts_table``."""
    counts = labelled_stream(stream, rules).groupBy("cohort").agg(F.count(F.lit(1)).alias("n_rows"))
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_sink(out))
    return _start(writer, checkpoint, once, processing_time)


def cohort_counts_table(spark: SparkSession, out: str) -> DataFrame:
    counts = latest(spark, out, ["cohort"], ["n_rows"])
    grid = spark.createDataFrame([(c,) for c in COHORTS], "cohort string")
    return grid.join(F.broadcast(counts), "cohort", "left").select(
        "cohort", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def start_creator_owner_counts(stream: DataFrame, rules: RuleSet, out: str, checkpoint: str, once: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Running positive rows per (creator, user); read with ``creator_owner_counts_table``.

    Keeping the state per creator and user spreads a dominant creator over
    many keys; the per-creator totals are summed when the table is read.
    """
    positives = labelled_stream(stream, rules).where(F.col("cohort") == POSITIVE)
    counts = positives.groupBy("creator_name", "userid").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_sink(out))
    return _start(writer, checkpoint, once, processing_time)


def creator_owner_counts_table(spark: SparkSession, out: str) -> DataFrame:
    per_user = latest(spark, out, ["creator_name", "userid"], ["n"])
    return per_user.groupBy("creator_name").agg(
        F.sum("n").cast("bigint").alias("n_comments"), F.count(F.lit(1)).cast("bigint").alias("n_users"))


def _dated(stream: DataFrame, rules: RuleSet) -> DataFrame:
    cols = (*KEY, "posted_at")
    rows = stream.select(*cols).where(F.col("userid").isNotNull() & F.col("comment").isNotNull()
                                      & F.col("posted_at").isNotNull())
    return rows, cols


def start_hourly_owner_comments(stream: DataFrame, rules: RuleSet, out: str, checkpoint: str,
                                once: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Running comments and owner comments per UTC hour of writing, late rows included."""
    rows, cols = _dated(stream, rules)
    rows = dedup_stream(rows, cols)
    hourly = rows.groupBy(F.window("posted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(rules.positive(F.lower(F.col("comment")))).alias("n_positive"))
    hourly = hourly.select(F.col("w.start").alias("window_start"), "n_comments", "n_positive")
    writer = hourly.writeStream.outputMode("update").foreachBatch(changelog_sink(out))
    return _start(writer, checkpoint, once, processing_time)


def hourly_owner_comments_table(spark: SparkSession, out: str) -> DataFrame:
    counts = latest(spark, out, ["window_start"], ["n_comments", "n_positive"])
    return counts.select("window_start", F.col("n_comments").cast("bigint"), F.col("n_positive").cast("bigint"))


def start_watermarked_hourly_counts(stream: DataFrame, rules: RuleSet, out: str, checkpoint: str,
                                    delay: str = "1 day", once: bool = True,
                                    processing_time: str | None = None) -> StreamingQuery:
    """Per UTC hour of writing, comments and owner comments, final once the hour closes.

    An hour closes when the largest event time seen has moved ``delay``
    past its end; rows arriving later are ignored, and state is dropped.
    Spark judges a row late against the watermark of the previous
    micro-batch, so a row may still count in the batch right after the
    watermark passed its hour.  Closed hours are appended to the Parquet
    table ``out``.
    """
    rows, cols = _dated(stream, rules)
    rows = rows.withWatermark("posted_at", delay).dropDuplicatesWithinWatermark(list(cols))
    hourly = rows.groupBy(F.window("posted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(rules.positive(F.lower(F.col("comment")))).alias("n_positive"))
    hourly = hourly.select(F.col("w.start").alias("window_start"), "n_comments", "n_positive")
    writer = hourly.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, once, processing_time)


def start_term_counts(stream: DataFrame, rules: RuleSet, out: str, checkpoint: str, once: bool = True,
                      processing_time: str | None = None, words: Sequence[str] | None = None) -> StreamingQuery:
    """Running term counts of positive rows; read with ``term_counts_table``."""
    positives = labelled_stream(stream, rules).where(F.col("cohort") == POSITIVE)
    listed = list(words) if words is not None else stop_words()
    terms = positives.select(F.explode(without_stop_words(tokenize(F.col("comment")), listed)).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_sink(out))
    return _start(writer, checkpoint, once, processing_time)


def term_counts_table(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, out, ["term"], ["n"]).select("term", F.col("n").cast("bigint"))


def start_unknown_scoring(stream: DataFrame, rules: RuleSet, w2v, model, out: str, checkpoint: str,
                          once: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Score new unknown rows with fitted word vectors and classifier; append to ``out``."""
    unknown = labelled_stream(stream, rules).where(F.col("cohort") == UNKNOWN).withColumn(
        "tokens", tokenize(F.col("comment")))
    scored = models.score(model, models.embed(w2v, unknown.select(*KEY, "tokens")))
    writer = (scored.select(*KEY, "score", "prediction").writeStream.format("parquet")
              .option("path", out).outputMode("append"))
    return _start(writer, checkpoint, once, processing_time)


def csv_ingest_sink(out: str):
    """A foreachBatch function that parses, validates and writes landed export lines.

    Files already ingested by an earlier batch are skipped; a replayed batch
    rewrites only its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch
        try:
            done = spark.read.parquet(f"{out}/files").where(F.col("batch") < batch_id).select("file_name")
            lines = lines.join(done, "file_name", "left_anti")
        except AnalysisException as error:
            # Before the first batch is written there is no list.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        checked = csv_export.validated(lines).persist()
        try:
            csv_export.good_records(checked).write.mode("overwrite").parquet(f"{out}/comments/batch={batch_id}")
            csv_export.quarantined(checked).write.mode("overwrite").parquet(
                f"{out}/quarantine/batch={batch_id}")
            lines.select("file_name").distinct().write.mode("overwrite").parquet(f"{out}/files/batch={batch_id}")
        finally:
            checked.unpersist()
    return write


def start_csv_ingest(line_stream: DataFrame, out: str, checkpoint: str, once: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Ingest landed export files: typed rows to ``out/comments``, rejects to ``out/quarantine``."""
    writer = line_stream.writeStream.foreachBatch(csv_ingest_sink(out))
    return _start(writer, checkpoint, once, processing_time)


def csv_ingest_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/comments").drop("batch")
