"""The owner audience: rule positives plus model-predicted unknown rows,
and the reports built on it (fraction, creators, users).

Distinct-user counts are cascades: rows are first grouped by
(key, userid), which combines a popular creator's rows inside each task,
and the groups are then counted per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiscope.functions.rules import POSITIVE
from audiscope.operators.ordering import top_k, with_rank
from audiscope.session import checkpoint_dir

RULE = "rule"
MODEL = "model"


def creator_order(by: str) -> list:
    """Descending ``by``, then creator_name by code point with null last."""
    return [F.desc(by), F.asc_nulls_last("creator_name")]


def creator_growth(rows: DataFrame, since) -> DataFrame:
    """Audience rows and users per creator, and the users who are new there since a time.

    ``rows`` holds creator_name, userid and ingested_at.  A user is new on a
    creator if none of their rows there arrived before ``since``.
    """
    per_user = rows.groupBy("creator_name", "userid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_first"))
    return per_user.groupBy("creator_name").agg(
        F.sum("_n").alias("n_comments"), F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("_first") >= F.lit(since)).alias("n_new_users"))


def predicted_positives(scored: DataFrame, cols=("creator_name", "userid", "comment", "score")) -> DataFrame:
    """Scored rows that the model calls owners (prediction 1.0)."""
    return scored.where(F.col("prediction") == 1.0).select(*cols)


def audience_rows(labelled: DataFrame, scored_unknown: DataFrame,
                  cols=("creator_name", "userid", "comment")) -> DataFrame:
    """Positive rows ('rule') stacked on predicted unknown rows ('model'), repeats kept."""
    rule = labelled.where(F.col("cohort") == POSITIVE).select(*cols, F.lit(RULE).alias("source"))
    model = scored_unknown.where(F.col("prediction") == 1.0).select(*cols, F.lit(MODEL).alias("source"))
    return rule.unionByName(model)


def rule_creator_ranking(labelled: DataFrame) -> DataFrame:
    """Creators ranked by positive comments: rank, creator_name, n_comments, n_users."""
    positives = labelled.where(F.col("cohort") == POSITIVE)
    return _creator_counts_ranked(positives, by="n_comments")


def _creator_counts(rows: DataFrame) -> DataFrame:
    per_user = rows.groupBy("creator_name", "userid").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("creator_name").agg(
        F.sum("_n").cast("bigint").alias("n_comments"), F.count(F.lit(1)).cast("bigint").alias("n_users"))


def _creator_counts_ranked(rows: DataFrame, by: str) -> DataFrame:
    ranked = with_rank(_creator_counts(rows), creator_order(by))
    return ranked.select("rank", "creator_name", "n_comments", "n_users")


def creator_comments(audience: DataFrame) -> DataFrame:
    """Creators ranked by audience comments: rank, creator_name, n_comments."""
    counts = audience.groupBy("creator_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"))
    return with_rank(counts, creator_order("n_comments")).select("rank", "creator_name", "n_comments")


def creator_audience(audience: DataFrame) -> DataFrame:
    """Creators ranked by distinct audience users: rank, creator_name, n_users."""
    counts = _creator_counts(audience).select("creator_name", "n_users")
    return with_rank(counts, creator_order("n_users")).select("rank", "creator_name", "n_users")


def owner_creators(audience: DataFrame) -> DataFrame:
    """Creators ranked by audience comments, with distinct audience users."""
    return _creator_counts_ranked(audience, by="n_comments")


def top_creators(audience: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` creators with the largest distinct audience, then most comments."""
    order = [F.desc("n_users"), F.desc("n_comments"), F.asc_nulls_last("creator_name")]
    return top_k(_creator_counts(audience), order, k).select("rank", "creator_name", "n_users", "n_comments")


def _user_flags(labelled: DataFrame, scored_unknown: DataFrame) -> DataFrame:
    """Per user: whether they have a cleaned row, positive rows and predicted rows."""
    rows = labelled.select(
        "userid", "creator_name", F.lit(True).alias("_cleaned"),
        (F.col("cohort") == POSITIVE).alias("_positive"), F.lit(False).alias("_predicted"))
    predicted = scored_unknown.select(
        "userid", "creator_name", F.lit(False).alias("_cleaned"), F.lit(False).alias("_positive"),
        (F.col("prediction") == 1.0).alias("_predicted"))
    return rows.unionByName(predicted)


def audience_fraction(labelled: DataFrame, scored_unknown: DataFrame) -> DataFrame:
    """Owner share of commenters, in the mixed form and as a share of users.

    mixed_fraction adds predicted *rows* to positive *users* before dividing
    by users, the job's headline figure, and can exceed 1;
    user_fraction divides distinct audience users by distinct users.
    """
    per_user = _user_flags(labelled, scored_unknown).groupBy("userid").agg(
        F.max("_cleaned").alias("_cleaned"), F.max("_positive").alias("_positive"),
        F.count_if("_predicted").alias("_predicted"))
    totals = per_user.agg(
        F.count_if("_cleaned").cast("bigint").alias("n_users"),
        F.count_if("_positive").cast("bigint").alias("n_positive_users"),
        F.coalesce(F.sum("_predicted"), F.lit(0)).cast("bigint").alias("n_predicted_rows"),
        F.count_if(F.col("_positive") | (F.col("_predicted") > 0)).cast("bigint").alias("n_audience_users"),
    )
    return totals.select(
        "*",
        F.round(F.try_divide(F.col("n_positive_users") + F.col("n_predicted_rows"),
                             F.col("n_users").cast("double")), 3).alias("mixed_fraction"),
        F.round(F.try_divide(F.col("n_audience_users"), F.col("n_users").cast("double")), 3).alias("user_fraction"),
    )


def audience_user_list(labelled: DataFrame, scored_unknown: DataFrame) -> DataFrame:
    """One row per audience user: n_positive, n_predicted, n_creators."""
    rows = _user_flags(labelled, scored_unknown).where(F.col("_positive") | F.col("_predicted"))
    per_creator = rows.groupBy("userid", "creator_name").agg(
        F.count_if("_positive").alias("_pos"), F.count_if("_predicted").alias("_pred"))
    return per_creator.groupBy("userid").agg(
        F.sum("_pos").cast("bigint").alias("n_positive"),
        F.sum("_pred").cast("bigint").alias("n_predicted"),
        F.count("creator_name").cast("bigint").alias("n_creators"),
    )


def audience_overlap(cleaned: DataFrame, audience: DataFrame, k: int = 3) -> DataFrame:
    """How much of the audience of each of the ``k`` top creators also comments on each other creator.

    Rows without a creator are left out.  Output: creator_name,
    other_creator, n_audience, n_shared, share; pairs without a shared user
    have no row.
    """
    named = audience.where(F.col("creator_name").isNotNull())
    top = top_creators(named, k).select("creator_name", F.col("n_users").alias("n_audience"))
    fans = named.select("creator_name", "userid").distinct().join(F.broadcast(top), "creator_name")
    visits = (cleaned.where(F.col("creator_name").isNotNull())
              .select("userid", F.col("creator_name").alias("other_creator")).distinct())
    shared = (fans.join(visits, "userid").where(F.col("creator_name") != F.col("other_creator"))
              .groupBy("creator_name", "other_creator", "n_audience").agg(F.count(F.lit(1)).alias("n_shared")))
    return shared.withColumn("share", F.col("n_shared") / F.col("n_audience"))


def video_audience(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Commenters and owners per video: video_id, n_users, n_positive_users, n_audience_users, share.

    ``comments`` holds userid, posted_at and the flags positive and audience
    (positive or predicted), ``videos`` video_id, userid and posted_at; a
    comment belongs to every video listed with its user and time.  Both sides
    are reduced to different keys before they are joined, so a commenter or
    video with very many rows is summed up inside each task, and repeated rows
    change nothing.
    """
    at = ["userid", "posted_at"]
    written = (comments.dropna(subset=at).groupBy(*at)
               .agg(F.max("positive").alias("_positive"), F.max("audience").alias("_audience")))
    seen = videos.dropna(subset=at).select("video_id", *at).distinct()
    per_user = (seen.join(written, at).groupBy("video_id", "userid")
                .agg(F.max("_positive").alias("_positive"), F.max("_audience").alias("_audience")))
    return (per_user.groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("n_users"), F.count_if("_positive").alias("n_positive_users"),
                 F.count_if("_audience").alias("n_audience_users"))
            .withColumn("share", F.col("n_audience_users") / F.col("n_users")))


def reach_plan(audience: DataFrame, goal: float = 0.5, tolerance: float = 0.9, tried: int = 200) -> DataFrame:
    """Creators that together reach the share ``goal`` of the audience, picked one after another.

    Each pick reaches at least ``tolerance`` times as many new users as the
    best creator would.  Output: rank, creator_name, n_users, n_new_users,
    n_reached_users, share.  Rows without a creator are left out.

    A round lines up the ``tried`` creators with the most new users, largest
    first, and counts each user for the first of them.  Those are the gains if
    all are picked in turn.  No creator can gain more than at the start of the
    round, so picks are right until one falls behind that by more than the
    tolerance; the next round starts there.  Only the creators of a round
    reach the driver.
    """
    spark = audience.sparkSession
    checkpoint_dir(spark)
    fans = audience.where(F.col("creator_name").isNotNull()).select("creator_name", "userid").distinct().checkpoint()
    size = fans.select("userid").distinct().count()
    picks: list[tuple[str, int]] = []
    reached, waiting = 0, fans
    while reached < goal * size:
        best = (waiting.groupBy("creator_name").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), "creator_name").limit(tried).collect())
        line = spark.createDataFrame([(r.creator_name, i) for i, r in enumerate(best)], "creator_name string, place int")
        placed = waiting.join(F.broadcast(line), "creator_name").groupBy("userid").agg(F.min("place").alias("place"))
        gains = dict(placed.groupBy("place").count().collect())
        before = len(picks)
        for place, creator in enumerate(best):
            if gains.get(place, 0) < tolerance * creator.n or reached >= goal * size:
                break
            picks.append((creator.creator_name, gains[place]))
            reached += gains[place]
        served = F.broadcast(line.where(F.col("place") < len(picks) - before).select("creator_name"))
        waiting = waiting.join(waiting.join(served, "creator_name").select("userid").distinct(), "userid", "left_anti").checkpoint()
    chosen = spark.createDataFrame([(i + 1, name, gain) for i, (name, gain) in enumerate(picks)],
                                   "rank int, creator_name string, n_new_users bigint")
    totals = fans.join(F.broadcast(chosen), "creator_name").groupBy("rank", "creator_name", "n_new_users").agg(
        F.count(F.lit(1)).alias("n_users"))
    # One row per pick.
    running = F.sum("n_new_users").over(Window.orderBy("rank"))
    return (totals.withColumn("n_reached_users", running)
            .select("rank", "creator_name", "n_users", "n_new_users", "n_reached_users",
                    (F.col("n_reached_users") / size).alias("share")))
