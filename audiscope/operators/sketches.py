"""Approximate operators with stated error bounds.

* ``heavy_hitters``: frequent terms by Spark's mergeable frequent-items
  sketch, in one pass and bounded memory.
* ``approx_distinct_users_per_creator``: HyperLogLog++ per creator.
* ``token_count_quantiles``: Greenwald-Khanna style percentiles per cohort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiscope.functions.rules import POSITIVE

_SKETCH_ERROR = 3.5


def heavy_hitters(rows: DataFrame, support: float = 0.001, error: float = 0.0005,
                  terms_col: str = "terms") -> DataFrame:
    """Terms that make up at least ``support`` of all term occurrences.

    Of T occurrences, every term with n >= support*T is reported, no term
    with n < (support - error)*T is, and each estimate n_est is at most
    error*T above the exact count.  Output: term, n_est (not ordered).
    """
    if not 0 < error < support < 1:
        raise ValueError("need 0 < error < support < 1")
    # A frequent-items sketch of m counters is off by 3.5/m of all occurrences at most.
    tracked = math.ceil(_SKETCH_ERROR / error)
    # No more terms than this can reach the support, by their estimates.
    reported = math.ceil(1 / (support - error))
    found = (rows.select(F.explode_outer(terms_col).alias("term")).where(F.col("term").isNotNull())
             .agg(F.expr(f"approx_top_k(term, {reported}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total")))
    return (found.select("_total", F.inline("_top").alias("term", "n_est"))
            .where(F.col("n_est") >= support * F.col("_total")).select("term", "n_est"))


def approx_distinct_users_per_creator(labelled: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per creator: estimated distinct users and distinct owner users.

    With the default relative standard deviation of 2%, an estimate is
    outside 10% of the exact count with negligible probability.
    """
    return labelled.groupBy("creator_name").agg(
        F.approx_count_distinct("userid", rsd).cast("bigint").alias("n_users"),
        F.approx_count_distinct(F.when(F.col("cohort") == POSITIVE, F.col("userid")), rsd)
        .cast("bigint").alias("n_positive_users"),
    )


def token_count_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per cohort with rows: p50, p90 and p99 of the token count.

    Each value occurs in the cohort and its rank is within n/accuracy of the
    exact rank.
    """
    q = F.percentile_approx(F.size("tokens"), [0.5, 0.9, 0.99], accuracy)
    return labelled.groupBy("cohort").agg(q.alias("_q")).select(
        "cohort", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
