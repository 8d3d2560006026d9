"""Repeatable random draws: samples, balancing and train/test splits.

Every draw is a function of a seed, a purpose and the row's content, so the
same input gives the same rows whatever its partitioning, and a recomputed
task draws the same rows again.  Different purposes give independent draws.

An exact sample of n rows takes the n rows with the smallest draw.  A
histogram of the draw's leading bits (a bounded number of buckets) finds the bucket that holds the
n-th row: rows of earlier buckets are kept by a filter, and only that one
bucket is sorted.  No task ever holds the whole sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiscope.config import BERNOULLI_FRACTION, NEGATIVE_RATIO, SEED, TRAIN_FRACTION

# Leading bits of the 64-bit draw that name a histogram bucket.
BUCKET_BITS = 20

_UNIT = float(1 << 53)


def draw(seed: int, purpose: str, key_cols: Sequence[str]) -> Column:
    """A 64-bit pseudo-random value per row, fixed by seed, purpose and key."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) for c in key_cols])


def uniform(seed: int, purpose: str, key_cols: Sequence[str]) -> Column:
    """A value in [0, 1) per row, fixed by seed, purpose and key."""
    return F.shiftright(draw(seed, purpose, key_cols), 11).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(_UNIT)


def _key_cols(df: DataFrame, key_cols: Sequence[str] | None) -> list[str]:
    return list(key_cols) if key_cols else df.columns


def sample_rows(df: DataFrame, n: int, seed: int = SEED, purpose: str = "sample",
                key_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement.

    ``key_cols`` (all columns by default) must tell rows apart; rows with
    equal keys are equal rows and any of them may be drawn.  Ties of the
    64-bit draw are broken by the key columns.  The input is read up to three
    times (histogram, kept buckets, boundary bucket), so pass a written table
    or a checkpointed frame.
    """
    keys = _key_cols(df, key_cols)
    if n <= 0:
        return df.limit(0)
    drawn = df.withColumn("_draw", draw(seed, purpose, keys))
    order = [F.col("_draw"), *[F.asc_nulls_first(c) for c in keys]]
    bucket = F.shiftright(F.col("_draw"), 64 - BUCKET_BITS)
    hist = drawn.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    cumulative = hist.withColumn("_cum", F.sum("_n").over(Window.orderBy("_bucket")))
    cut = cumulative.where(F.col("_cum") >= n).orderBy("_bucket").limit(1).collect()
    if not cut:
        return df
    boundary, before = cut[0]["_bucket"], cut[0]["_cum"] - cut[0]["_n"]
    inside = drawn.where(bucket < F.lit(boundary))
    edge = drawn.where(bucket == F.lit(boundary)).orderBy(*order).limit(int(n - before))
    return inside.unionByName(edge).drop("_draw")


def bernoulli_sample(df: DataFrame, fraction: float = BERNOULLI_FRACTION, seed: int = SEED,
                     key_cols: Sequence[str] | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.where(uniform(seed, "bernoulli", _key_cols(df, key_cols)) < F.lit(float(fraction)))


def balanced_size(n_positive: int, n_negative: int, ratio: int = NEGATIVE_RATIO) -> int:
    return min(ratio * n_positive, n_negative)


def downsample_negatives(negatives: DataFrame, n_positive: int, ratio: int = NEGATIVE_RATIO,
                         seed: int = SEED, key_cols: Sequence[str] | None = None,
                         n_negative: int | None = None) -> DataFrame:
    """min(ratio x positives, negatives) negative rows, uniformly drawn."""
    if n_positive <= 0:
        return negatives.limit(0)
    total = n_negative if n_negative is not None else negatives.count()
    return sample_rows(negatives, balanced_size(n_positive, total, ratio), seed, "balance", key_cols)


def train_test_split(df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED,
                     key_cols: Sequence[str] | None = None, split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'train' with probability ``train_fraction``, else 'test'."""
    u = uniform(seed, "split", _key_cols(df, key_cols))
    return df.withColumn(split_col, F.when(u < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test")))
