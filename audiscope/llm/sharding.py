"""Training shards that each hold the corpus's own mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  Sorting
all rows by their fractional rank (rank over source size) interleaves the
sources in proportion, so any contiguous cut of that order holds every
source in its overall share.  Equal cuts give shards whose row counts
differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiscope.llm.common import read_documents, stored, utf8_bytes, with_position

SHARDS = 16
SEED = 17


def assign_shards(docs: DataFrame, n_shards: int = SHARDS, seed: int = SEED, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give each row of ``docs`` (doc_id, source, ...) a shard and a slot in it.

    Returns doc_id, the columns named in ``carry``, ``shard`` (0 to
    ``n_shards`` - 1) and ``slot`` (0-based, without gaps).  Rows without a
    source form a source of their own.  Repeated rows each get a slot.  An
    empty table gives an empty result, and with fewer rows than shards some
    shards stay empty.  Only the named columns travel, never the texts.
    """
    keys = docs.select("doc_id", *carry, F.col("source").alias("_source"),
                       F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("_draw"))
    ranked = with_position(keys, [F.col("_source"), F.col("_draw"), F.col("doc_id")], "_position")
    sources = stored(ranked.groupBy("_source").agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_size")))
    n_rows = sources.agg(F.sum("_size")).first()[0] or 0
    share = (F.col("_position") - F.col("_first") + F.lit(0.5)) / F.col("_size")
    fractional = (ranked.withColumnRenamed("_source", "_own")
                  .join(sources, F.col("_own").eqNullSafe(F.col("_source")))
                  .select("doc_id", *carry, share.alias("_share"), "_draw"))
    placed = with_position(fractional, [F.col("_share"), F.col("_draw"), F.col("doc_id")], "_at")
    shard = F.expr(f"_at * {n_shards} div {max(n_rows, 1)}")
    first = F.expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_at") - first)
            .select("doc_id", *carry, "shard", "slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write whole documents below ``path``, a folder per shard, each file in slot order.

    ``shards`` comes from ``assign_shards``.  Rows that share a doc_id take
    that id's slots in the order of their texts.  Columns named shard or slot are
    replaced.
    """
    def numbered(rows: DataFrame, *order: str) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(*order)))

    own = numbered(docs.drop("shard", "slot"), "text").withColumnRenamed("doc_id", "_id").withColumnRenamed("_copy", "_own")
    slots = numbered(shards.select("doc_id", "shard", "slot"), "shard", "slot")
    placed = own.join(slots, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_own") == F.col("_copy")))
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("doc_id", *(c for c in docs.columns if c not in ("doc_id", "shard", "slot")), "slot", "shard")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and text checksum.

    ``size`` is the number of UTF-8 bytes of the text plus one for its
    separator.  ``grown_shard`` is null, because under this law a new shard
    moves rows between all shards.
    """
    sized = read_documents(spark, tables_dir).select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(utf8_bytes(F.col("text"))).alias("text_crc32"))
    placed = assign_shards(sized, carry=("size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
