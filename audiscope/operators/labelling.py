"""Labelling of cleaned comments by phrase rules, and counts per cohort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiscope.functions.rules import COHORTS, NEGATIVE, POSITIVE, UNKNOWN, RuleSet, once
from audiscope.functions.text import tokenize


def flag_positive(df: DataFrame, rules: RuleSet, text_col: str = "comment") -> DataFrame:
    """Add is_positive: the lower-cased text holds an owner phrase."""
    return df.withColumn("is_positive", rules.positive(F.lower(F.col(text_col))))


def flag_negative(df: DataFrame, rules: RuleSet, text_col: str = "comment") -> DataFrame:
    """Add is_negative: the lower-cased text holds no owner and no exclude phrase."""
    return df.withColumn("is_negative", rules.negative(F.lower(F.col(text_col))))


def label_comments(cleaned: DataFrame, rules: RuleSet, with_tokens: bool = False) -> DataFrame:
    """Add is_positive, is_negative and cohort to cleaned (lower-cased) comments.

    With ``with_tokens`` the word tokens of the text are added as well.
    """
    text = F.col("comment")
    out = cleaned.withColumn("cohort", rules.cohort(text))
    out = out.withColumn("is_positive", F.col("cohort") == POSITIVE).withColumn(
        "is_negative", F.col("cohort") == NEGATIVE)
    if with_tokens:
        out = out.withColumn("tokens", tokenize(text, to_lowercase=False))
    return out


def labelled_cohorts(labelled: DataFrame) -> DataFrame:
    """Positive and negative rows with their cohort; unknown rows are left out."""
    return labelled.where(F.col("cohort") != UNKNOWN)


def positive_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("cohort") == POSITIVE)


def negative_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("cohort") == NEGATIVE)


def unknown_cohort(labelled: DataFrame) -> DataFrame:
    """Rows that neither rule labels: the rows a model must classify."""
    return labelled.where(F.col("cohort") == UNKNOWN)


def encode_label(labelled: DataFrame) -> DataFrame:
    """Labelled rows with an integer label: 1 positive, 0 negative."""
    return labelled_cohorts(labelled).withColumn("label", F.col("is_positive").cast("int"))


def cohort_counts(labelled: DataFrame) -> DataFrame:
    """One row per cohort with n_rows, all three present even when zero."""
    counts = labelled.agg(*[F.count_if(F.col("cohort") == c).alias(c) for c in COHORTS])
    rows = F.array(*[F.struct(F.lit(c).alias("cohort"), F.col(c).cast("bigint").alias("n_rows"))
                     for c in COHORTS])
    return counts.select(F.inline(rows))


def rule_set_labelling(cleaned: DataFrame, rule_sets: Mapping[str, RuleSet]) -> DataFrame:
    """Cohort sizes under every rule set: rule_set, cohort, n_rows, n_users.

    Each row is labelled once per rule set; the (rule set, cohort, user)
    counts are combined inside each task before they are shuffled.
    """
    spark = cleaned.sparkSession
    text = F.col("comment")
    names = sorted(rule_sets)
    labels = F.array(*[
        F.struct(F.lit(n).alias("rule_set"), rule_sets[n].cohort(text).alias("cohort"))
        for n in names
    ])
    per_user = (cleaned.select("userid", F.inline(labels))
                .groupBy("rule_set", "cohort", "userid").agg(F.count(F.lit(1)).alias("_n")))
    counts = per_user.groupBy("rule_set", "cohort").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_users"))
    grid = spark.createDataFrame([(n, c) for n in names for c in COHORTS], "rule_set string, cohort string")
    return (grid.join(F.broadcast(counts), ["rule_set", "cohort"], "left")
            .select("rule_set", "cohort",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users")))


def phrase_hit_counts(cleaned: DataFrame, rules: RuleSet) -> DataFrame:
    """Per owner phrase: n_rows, n_users and n_only (rows matching no other phrase)."""
    spark = cleaned.sparkSession
    phrases = list(dict.fromkeys(rules.owner))
    if not phrases:
        return spark.createDataFrame([], "phrase string, n_rows bigint, n_users bigint, n_only bigint")
    listed = F.array(*[F.lit(p) for p in phrases])
    matched = once(F.col("comment"), lambda t: F.filter(listed, lambda p: t.contains(p)))
    hits = (cleaned.select("userid", matched.alias("_hits"))
            .where(F.size("_hits") > 0)
            .select("userid", (F.size("_hits") == 1).alias("_only"), F.explode("_hits").alias("phrase")))
    per_user = hits.groupBy("phrase", "userid").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_only").alias("_n_only"))
    counts = per_user.groupBy("phrase").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_users"), F.sum("_n_only").alias("n_only"))
    grid = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    return (grid.join(F.broadcast(counts), "phrase", "left")
            .select("phrase", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("n_rows", "n_users", "n_only")]))


def phrase_precision(scored: DataFrame, rules: RuleSet) -> DataFrame:
    """Per owner phrase: n_rows that contain it, n_predicted of them that score above 0.5, and their share.

    ``scored`` holds comment and score.  The share is null for a phrase that no row contains.
    """
    phrases = list(dict.fromkeys(rules.owner))
    spark = scored.sparkSession
    listed = F.array(*[F.lit(p) for p in phrases]).cast("array<string>")
    matched = once(F.col("comment"), lambda t: F.filter(listed, lambda p: t.contains(p)))
    counts = (scored.select(F.explode(matched).alias("phrase"), (F.col("score") > 0.5).alias("_predicted"))
              .groupBy("phrase").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("_predicted").alias("n_predicted")))
    grid = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    return grid.join(F.broadcast(counts), "phrase", "left").select(
        "phrase", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
        (F.col("n_predicted") / F.col("n_rows")).alias("share"))
