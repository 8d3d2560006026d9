"""Profiles of labelled comments per user, creator, cohort and time.

Distinct counts are written as cascades of plain aggregations (group by the
key and userid, then by the key), which Spark combines inside each task
before shuffling, so a creator or user that holds a large share of the rows
does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiscope.functions.rules import COHORTS, NEGATIVE, POSITIVE, UNKNOWN, RuleSet
from audiscope.operators.ordering import with_rank

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def distinct_users(labelled: DataFrame) -> DataFrame:
    """n_users, n_positive_users and positive_user_share (null without users)."""
    per_user = labelled.groupBy("userid").agg(F.max(F.col("cohort") == POSITIVE).alias("_owner"))
    return per_user.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.count_if("_owner").cast("bigint").alias("n_positive_users"),
    ).select("*", F.try_divide(F.col("n_positive_users"), F.col("n_users").cast("double"))
             .alias("positive_user_share"))


def creator_owner_share(labelled: DataFrame) -> DataFrame:
    """Per creator: n_users, n_positive_users and their share."""
    per_user = labelled.groupBy("creator_name", "userid").agg(
        F.max(F.col("cohort") == POSITIVE).alias("_owner"))
    return per_user.groupBy("creator_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.count_if("_owner").cast("bigint").alias("n_positive_users"),
    ).select("*", (F.col("n_positive_users") / F.col("n_users")).alias("share"))


def _cohort_counts(prefix: str = "n_") -> list[Column]:
    return [F.count_if(F.col("cohort") == c).cast("bigint").alias(f"{prefix}{c}") for c in COHORTS]


def creator_owner_lift(labelled: DataFrame) -> DataFrame:
    """Creators whose audience over-indexes on owners.

    Per creator: n_users (distinct commenters),
    n_positive_users, share and lift = share / (owner share of all
    commenters), ranked by lift, then users, then creator_name.  A lift of 2
    means owners are twice as common among its commenters as overall; unlike
    raw counts, it does not simply favour the largest channels.
    """
    overall = distinct_users(labelled).select("positive_user_share").scalar()
    shares = creator_owner_share(labelled)
    with_lift = shares.withColumn("lift", F.try_divide(F.col("share"), overall))
    order = [F.desc_nulls_last("lift"), F.desc("n_users"), F.asc_nulls_last("creator_name")]
    return with_rank(with_lift, order).select("rank", "creator_name", "n_users", "n_positive_users", "share", "lift")


def user_cohort_rollup(labelled: DataFrame) -> DataFrame:
    """Per user: comments in total and per cohort, distinct creators, is_owner."""
    per_creator = labelled.groupBy("userid", "creator_name").agg(
        F.count(F.lit(1)).alias("_n"), *_cohort_counts("_"))
    return per_creator.groupBy("userid").agg(
        F.sum("_n").cast("bigint").alias("n_comments"),
        *[F.sum(f"_{c}").cast("bigint").alias(f"n_{c}") for c in COHORTS],
        F.count("creator_name").cast("bigint").alias("n_creators"),
    ).withColumn("is_owner", F.col(f"n_{POSITIVE}") > 0)


def creator_cohort_matrix(labelled: DataFrame) -> DataFrame:
    """Per creator: rows in each cohort and in total."""
    return labelled.groupBy("creator_name").agg(
        *_cohort_counts(), F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def comment_length_profile(labelled: DataFrame) -> DataFrame:
    """Per cohort (all three present): rows, tokens, empty rows, max and mean length."""
    length = F.size("tokens")
    parts = []
    for c in COHORTS:
        inside = F.col("cohort") == c
        parts += [
            F.count_if(inside).alias(f"{c}_rows"),
            F.sum(F.when(inside, length)).alias(f"{c}_tokens"),
            F.count_if(inside & (length == 0)).alias(f"{c}_empty"),
            F.max(F.when(inside, length)).alias(f"{c}_max"),
        ]
    row = labelled.agg(*parts)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("cohort"),
            F.col(f"{c}_rows").cast("bigint").alias("n_rows"),
            F.coalesce(F.col(f"{c}_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
            F.col(f"{c}_empty").cast("bigint").alias("n_empty"),
            F.coalesce(F.col(f"{c}_max"), F.lit(0)).cast("bigint").alias("max_tokens"),
            F.try_divide(F.coalesce(F.col(f"{c}_tokens"), F.lit(0)).cast("double"),
                         F.col(f"{c}_rows").cast("double")).alias("avg_tokens"),
        )
        for c in COHORTS
    ])
    return row.select(F.inline(rows))


def _dated_positive(raw: DataFrame, rules: RuleSet) -> DataFrame:
    rows = raw.where(F.col("userid").isNotNull() & F.col("comment").isNotNull()
                     & F.col("posted_at").isNotNull())
    return rows.withColumn("_positive", rules.positive(F.lower(F.col("comment"))))


def daily_owner_comments(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Per UTC day of writing: comments, owner comments and owner commenters.

    Rows equal in creator_name, userid, comment and posted_at count once,
    so a comment sent twice counts once.
    """
    rows = (raw.select("creator_name", "userid", "comment", "posted_at")
            .where(F.col("userid").isNotNull() & F.col("comment").isNotNull() & F.col("posted_at").isNotNull())
            .dropDuplicates(["creator_name", "userid", "comment", "posted_at"]))
    rows = rows.select("userid", utc_day("posted_at").alias("day"),
                       rules.positive(F.lower(F.col("comment"))).alias("_positive"))
    per_user = rows.groupBy("day", "userid").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_positive").alias("_pos"))
    return per_user.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("n_comments"),
        F.sum("_pos").cast("bigint").alias("n_positive"),
        F.count_if(F.col("_pos") > 0).cast("bigint").alias("n_positive_users"),
    )


def monthly_owner_user_share(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Per UTC month of writing: distinct commenters, owners among them, share."""
    rows = _dated_positive(raw, rules).select(
        "userid", F.trunc(utc_day("posted_at"), "month").alias("month"), "_positive")
    per_user = rows.groupBy("month", "userid").agg(F.max("_positive").alias("_owner"))
    return per_user.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.count_if("_owner").cast("bigint").alias("n_positive_users"),
    ).select("*", (F.col("n_positive_users") / F.col("n_users")).alias("share"))


__all__ = [
    "NEGATIVE", "UNKNOWN", "comment_length_profile", "creator_cohort_matrix", "creator_owner_lift",
    "creator_owner_share",
    "daily_owner_comments", "distinct_users", "monthly_owner_user_share", "user_cohort_rollup", "utc_day",
]
