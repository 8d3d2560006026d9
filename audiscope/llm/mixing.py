"""Interleaving of sources at target weights by Pfair scheduling.

Each source is a stream of blocks.  Block k of a source with weight w may
start at floor(k / w) and must be placed before ceil((k + 1) / w).  Serving
the block with the earliest deadline in every slot meets all deadlines, so
in any prefix of the mix each source is less than one block away from its
target.  Weights are whole parts of a frame of slots.  The schedule repeats
after each frame, so it is worked out once and every block's slot follows
by arithmetic.  The frame gets the length at which the weights come nearest
to whole parts; each repetition adds what is left of the difference, less
than one block, to a source's distance from its exact weight.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.llm.common import read_documents, with_position

#: Rows of one source that are placed together.
BLOCK_ROWS = 16
#: Slots of one frame at most; sources below one part of it get one slot all the same.
FRAME = 50_000
#: Frame lengths that are tried, from the longest down; for a short frame only the upper twentieth.
LENGTHS = 500
#: Default weights are source sizes to this power: below 1, small sources gain.
TEMPERATURE = 0.7
SEED = 29


def frame_parts(weights: dict[str | None, float], frame: int = FRAME) -> dict[str | None, int]:
    """Whole slots of a frame for each source, one at least, as near to its weight as can be."""
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    shares = np.array(list(weights.values()), float) / sum(weights.values())
    lengths = range(frame, frame - min(LENGTHS, frame // 20 + 1), -1)
    slots = min(lengths, key=lambda n: np.abs(np.rint(shares * n) - shares * n).max().round(6))
    # Shares that are whole but for the error of floating point stay whole.
    exact = (shares * slots).round(6)
    parts = np.floor(exact).astype(int)
    short = slots - parts.sum()
    parts[np.argsort(parts - exact, kind="stable")[:short]] += 1
    return {source: max(1, int(part)) for source, part in zip(weights, parts)}


def frame_schedule(parts: dict[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """(source, block, release, deadline, slot) of every block of one frame, earliest deadline first."""
    slots = sum(parts.values())
    names = list(parts)
    waiting = [(0, i, 0) for i in range(len(names))]
    ready: list[tuple[int, int, int, int]] = []
    placed = []
    heapq.heapify(waiting)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            release, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * slots // parts[names[i]]), i, k, release))
        deadline, i, k, release = heapq.heappop(ready)
        placed.append((names[i], k, release, deadline, slot))
        if k + 1 < parts[names[i]]:
            heapq.heappush(waiting, ((k + 1) * slots // parts[names[i]], i, k + 1))
    return placed


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS,
                frame: int = FRAME, seed: int = SEED) -> DataFrame:
    """The place of every row of ``docs`` (doc_id, source, ...) in the mix.

    Returns doc_id, source, block, release, deadline, slot and ``offset`` (the
    row's place in its block).  Sorting by slot and offset gives the mix.
    ``weights`` maps sources to positive numbers and must name every source;
    by default they are source sizes to the power ``TEMPERATURE``.  Rows
    without a source are a source of their own (key None).  No row is dropped
    or repeated: once a source has run out, its slots stay empty and the
    others keep their relative weights.  What is gathered on the driver is
    one row per source.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    keys = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                       F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("_draw"))
    ranked = with_position(keys, [F.col("source"), F.col("_draw"), F.col("doc_id")], "_position")
    sizes = ranked.groupBy("source").agg(F.min("_position").alias("first"), F.count(F.lit(1)).alias("n_rows")).collect()
    if weights is None:
        weights = {r.source: r.n_rows ** TEMPERATURE for r in sizes}
    if missing := {r.source for r in sizes} - set(weights):
        raise ValueError(f"no weight for sources {sorted(map(str, missing))}")
    parts = frame_parts({r.source: weights[r.source] for r in sizes}, frame) if sizes else {}
    slots = sum(parts.values())
    starts = spark.createDataFrame([(r.source, r.first, parts[r.source]) for r in sizes],
                                   "_source string, _first bigint, _part bigint")
    pattern = spark.createDataFrame(frame_schedule(parts) if parts else [],
                                    "_source string, _k bigint, _release bigint, _deadline bigint, _slot bigint")
    # One row per source and one per slot of the frame: bounded by the settings, whatever the corpus holds.
    blocks = (ranked.join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_row", F.col("_position") - F.col("_first"))
              .withColumn("block", F.expr(f"_row div {block_rows}"))
              .withColumn("_of", F.expr("block div _part"))
              .withColumn("_in", F.expr("block % _part")))
    shift = F.col("_of") * slots
    return (blocks.join(F.broadcast(pattern), F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("_in") == F.col("_k")))
            .select("doc_id", "source", "block", (F.col("_release") + shift).alias("release"),
                    (F.col("_deadline") + shift).alias("deadline"), (F.col("_slot") + shift).alias("slot"),
                    (F.col("_row") % block_rows).cast("int").alias("offset")))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None,
                   position: str | None = None) -> DataFrame:
    """``docs`` with unchanged columns and rows, laid out in the order of the mix.

    Spark does not promise to read files in the order they were written, so a
    column named ``position`` can be added: sorting by it gives the mix again.
    It takes the place of a column of that name.  Rows that share a doc_id
    share a position.
    """
    kept = [f"_row.`{c}`" for c in docs.columns if c != position]
    own = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_id"))
    places = mix_sources(docs, weights).groupBy("doc_id").agg(
        F.min(F.col("slot") * BLOCK_ROWS + F.col("offset")).alias("_place"))
    return (own.join(places, F.col("_id").eqNullSafe(F.col("doc_id")), "left")
            .repartitionByRange(F.col("_place"), F.col("_id"))
            .sortWithinPartitions("_place", "_id")
            .select(*kept, *([F.col("_place").alias(position)] if position else [])))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in the weighted mix of sources."""
    return mix_sources(read_documents(spark, tables_dir))
