"""Global ranks and running totals that stay distributed.

A window with an ORDER BY and no PARTITION BY moves every row into one
task.  Instead, rows are range-partitioned on the sort key, the partition
of each row is fixed by a reliable checkpoint, and each partition adds the
row counts (or totals) of the partitions before it.  Only one number per
partition travels to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiscope.session import checkpoint_dir

_PART = "_range_part"


def _range_staged(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    # The checkpoint pins each row's partition: a recomputation could draw
    # other range bounds, and the offsets below must match the rows.
    return staged.checkpoint(eager=True)


def with_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
              num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    ``order`` must order the rows uniquely (break ties by a key), so the
    rank is the row number of that order.  Rows are numbered inside each
    sorted range partition before the checkpoint, so ranking costs one
    range shuffle and no second exchange.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_PART, part)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33))
              .checkpoint(eager=True))
    sizes = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        _PART, (F.sum("_size").over(Window.orderBy(_PART)) - F.col("_size")).alias("_offset"))
    return (staged.join(F.broadcast(offsets), _PART)
            .withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop(_PART, "_offset", "_local"))


def with_running_total(df: DataFrame, order: Sequence[Column], value: str, out_col: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Add the running total of ``value`` in the order ``order``, current row included."""
    staged = _range_staged(df, order, num_partitions)
    totals = staged.groupBy(_PART).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        _PART, (F.sum("_total").over(Window.orderBy(_PART)) - F.col("_total")).alias("_offset"))
    local = F.sum(value).over(Window.partitionBy(_PART).orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (staged.join(F.broadcast(offsets), _PART)
            .withColumn(out_col, F.col("_offset") + local)
            .drop(_PART, "_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based rank.

    Spark plans the sort and limit as a per-task top-k, so only ``k`` rows
    per task are shuffled and ranked.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
