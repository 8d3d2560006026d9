"""Exact deduplication with counting quotient filters.

A 64-bit fingerprint of the normalised text is split into a quotient (its
high bits, which name a run) and a remainder.  Each partition builds its own
filter: per quotient, the sorted remainders with their counts.  Filters are
merged run by run, by sorting the remainders together and adding counts,
which loses nothing.  Only documents whose fingerprint was counted more than
once are then compared byte by byte.  The repeated fingerprints are written as
a table, whose size Spark knows: while it is small, every task looks its
documents up in a copy of it, and no other text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.llm.common import read_documents, stored
from audiscope.session import scratch_path

#: High bits of a fingerprint that name its run in the filter.
QUOTIENT_BITS = 20
#: Fingerprints that a partition gathers before it builds a filter of them; only a larger partition builds several.
FILTER_ROWS = 4_000_000
_REMAINDER_BITS = 64 - QUOTIENT_BITS
_RUNS = "quotient int, remainders array<bigint>, counts array<bigint>"


def normalised(text) -> F.Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(fingerprints: np.ndarray, counts: np.ndarray, least: int = 1) -> pa.RecordBatch:
    """The filter's runs: equal fingerprints added up, grouped by quotient."""
    order = np.argsort(fingerprints, kind="stable")
    values, counts = fingerprints[order], counts[order]
    firsts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    totals = np.add.reduceat(counts, firsts) if len(firsts) else counts
    values = values[firsts][totals >= least]
    totals = totals[totals >= least]
    quotients = (values >> np.uint64(_REMAINDER_BITS)).astype(np.int32)
    remainders = (values & np.uint64((1 << _REMAINDER_BITS) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(values) else np.empty(0, np.int64)
    offsets = pa.array(np.r_[starts, len(values)].astype(np.int32))
    return pa.record_batch([
        pa.array(quotients[starts]), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
        pa.ListArray.from_arrays(offsets, pa.array(totals.astype(np.int64)))],
        names=["quotient", "remainders", "counts"])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of a partition."""
    held, size = [np.empty(0, np.uint64)], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64).copy())
        size += len(held[-1])
        if size >= FILTER_ROWS:
            yield _runs(np.concatenate(held), np.ones(size, np.int64))
            held, size = [np.empty(0, np.uint64)], 0
    yield _runs(np.concatenate(held), np.ones(size, np.int64))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs that arrive in quotient order; the last run of a batch waits for the next."""
    held, held_counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        runs, remainders, counts = batch.columns
        sizes = np.diff(runs_offsets(remainders))
        quotients = np.repeat(runs.to_numpy(zero_copy_only=False).astype(np.uint64), sizes)
        values = np.r_[held, (quotients << np.uint64(_REMAINDER_BITS))
                       | remainders.flatten().to_numpy(zero_copy_only=False).view(np.uint64)]
        totals = np.r_[held_counts, counts.flatten().to_numpy(zero_copy_only=False)]
        if not len(values):
            continue
        waiting = values >> np.uint64(_REMAINDER_BITS) == values[-1] >> np.uint64(_REMAINDER_BITS)
        held, held_counts = values[waiting], totals[waiting]
        yield _runs(values[~waiting], totals[~waiting], least=2)
    yield _runs(held, held_counts, least=2)


def runs_offsets(lists: pa.ListArray) -> np.ndarray:
    return lists.offsets.to_numpy(zero_copy_only=False)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the bigint column ``fingerprint`` that occur more than once, with their count."""
    built = fingerprints.select("fingerprint").mapInArrow(_build, _RUNS)
    merged = (built.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(_merge, _RUNS))
    return (merged.select("quotient", F.explode(F.arrays_zip("remainders", "counts")).alias("_entry"))
            .select((F.shiftleft(F.col("quotient").cast("bigint"), _REMAINDER_BITS)
                     .bitwiseOR(F.col("_entry.remainders"))).alias("fingerprint"),
                    F.col("_entry.counts").alias("n_rows")))


def group_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text, ...).

    Texts are equal when their normalised bytes are; a null text is empty.
    Returns doc_id, keep_id (the smallest doc_id of the group), group_size,
    kept and text_sha256.  Of rows that repeat the kept doc_id itself, all
    count as kept.  Rows without a doc_id count in their group but stand for it
    only if no row there has one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = normalised(F.col("text"))
    digests = stored(docs.select("doc_id", text.alias("_text")).select(
        "doc_id", F.xxhash64("_text").alias("fingerprint"), F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")))
    repeated = scratch_path(spark, "repeated-fingerprints")
    repeated_fingerprints(digests).select("fingerprint").write.parquet(repeated)
    # Equal grouping keys are equal bytes, and copies inside a task are
    # combined before the shuffle, however large their group.
    groups = (docs.select("doc_id", text.alias("_text")).withColumn("fingerprint", F.xxhash64("_text"))
              .join(spark.read.parquet(repeated), "fingerprint", "left_semi")
              .groupBy("_text").agg(F.min("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
              .where("_size > 1")
              .select(F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"), "_keep", "_size"))
    keep = F.coalesce("_keep", "doc_id")
    return digests.join(stored(groups), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size"),
        (keep.eqNullSafe(F.col("doc_id"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of equal texts; columns stay as they are.

    Where rows share a doc_id, they go only if each of them is a copy of another id's row.
    Rows without a doc_id stay.
    """
    dropped = group_copies(docs).groupBy("doc_id").agg(F.max("kept").alias("_kept")).where("NOT _kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-copy group of every document, dropped ones included."""
    return group_copies(read_documents(spark, tables_dir))
