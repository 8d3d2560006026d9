"""Helpers shared by the corpus operators: reading, stored steps, global positions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiscope.session import checkpoint_dir
from audiscope.sources.tables import read_table

#: Characters of text that a Python task holds as words at one time.
CHUNK_CHARS = 2_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def utf8_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def bucket_of(doc_id: Column, buckets: int) -> Column:
    """A fixed bucket of a document: the CRC-32 of its id, written as text, modulo ``buckets``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def drawn_by_id(rows: DataFrame, share: Column | float) -> DataFrame:
    """The rows whose doc_id hashes into the lowest ``share`` (0 to 1) of all 64-bit values."""
    return rows.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < share)


def with_position(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    Rows are range-partitioned and sorted, then numbered inside their
    partition.  A checkpoint pins them there, and each partition adds the
    sizes of the partitions before it.  Only one number per partition is
    gathered and broadcast.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    staged = stored(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_part", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def in_chunks(texts: Iterable, limit: int = CHUNK_CHARS, empty: str | bytes = "") -> Iterator[list]:
    """Runs of whole texts of about ``limit`` characters; null counts as ``empty``."""
    run: list = []
    size = 0
    for text in texts:
        run.append(text or empty)
        size += len(run[-1]) + 100
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run
