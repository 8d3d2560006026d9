"""Term counts of comments: what owners write about.

Terms are a comment's tokens without stop words.  Counting explodes the
term arrays and aggregates; partial aggregation inside each task absorbs
very frequent terms before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiscope.functions.rules import NEGATIVE, POSITIVE, RuleSet
from audiscope.functions.text import remove_stop_words, stop_words
from audiscope.operators.ordering import top_k, with_rank


def term_order() -> list:
    """Count descending, then the term by code point."""
    return [F.desc("n"), F.asc("term")]


def with_terms(df: DataFrame, words: Iterable[str] | None = None,
               tokens_col: str = "tokens", terms_col: str = "terms") -> DataFrame:
    """Add the terms of each row: its tokens without stop words, order and repeats kept."""
    return remove_stop_words(df, tokens_col, terms_col, words if words is not None else stop_words())


def explode_terms(rows: DataFrame, terms_col: str = "terms", *keep: str) -> DataFrame:
    """One row per term occurrence.

    ``explode`` would let the optimizer infer a non-empty-array filter and
    push it below the deduplication, tokenizing every row twice; the outer
    form with a null test tokenizes once.
    """
    out = rows.select(*keep, F.explode_outer(terms_col).alias("term"))
    return out.where(F.col("term").isNotNull())


def term_frequency(rows: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Every occurrence of every term: term, n."""
    return explode_terms(rows, terms_col).groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def top_terms(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent terms, ties broken by the term: rank, term, n."""
    return top_k(counts, term_order(), k).select("rank", "term", "n")


def ranked_terms(counts: DataFrame) -> DataFrame:
    """All terms with their rank by count, ties broken by the term."""
    return with_rank(counts, term_order()).select("rank", "term", "n")


def term_weights(counts: DataFrame, max_terms: int = 20_000) -> DataFrame:
    """Word-cloud weights of the ``max_terms`` most frequent terms: n / largest n."""
    first = counts.orderBy(*term_order()).limit(max_terms)
    return first.select("term", "n", (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def owner_term_lift(labelled: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Per term of labelled rows: n_positive, n_negative and the lift of owners.

    lift = (n_positive / all positive terms) / (n_negative / all negative
    terms), null when the term never occurs in negative rows.
    """
    rows = labelled.where(F.col("cohort").isin(POSITIVE, NEGATIVE))
    flagged = rows.withColumn("_pos", F.col("cohort") == POSITIVE)
    counts = (explode_terms(flagged, terms_col, "_pos")
              .groupBy("term").agg(F.count_if("_pos").cast("bigint").alias("n_positive"),
                                   F.count_if(~F.col("_pos")).cast("bigint").alias("n_negative")))
    t_pos = counts.select(F.sum("n_positive")).scalar()
    t_neg = counts.select(F.sum("n_negative")).scalar()
    lift = F.when(F.col("n_negative") > 0,
                  F.try_divide(F.col("n_positive") / t_pos, F.col("n_negative") / t_neg))
    return counts.select("term", "n_positive", "n_negative", lift.alias("lift"))


def creator_top_terms(rows: DataFrame, k: int = 10, terms_col: str = "terms") -> DataFrame:
    """Per creator, its ``k`` most used terms: creator_name, rank, term, n.

    The rank filter is planned as a per-task group limit, so at most ``k``
    terms per creator and task are shuffled even for a dominant creator.
    """
    counts = (explode_terms(rows, terms_col, "creator_name")
              .groupBy("creator_name", "term").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    order = Window.partitionBy("creator_name").orderBy(*term_order())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("creator_name", F.col("rank").cast("int"), "term", "n"))


def phrase_candidates(scored: DataFrame, rules: RuleSet) -> DataFrame:
    """Pairs of neighbouring tokens that start with an exclude phrase, such as 'my husky', and how owner-like they are.

    ``scored`` holds userid, tokens and prediction.  A row counts once for each
    different phrase in it.  Output: phrase, n_rows, n_users, n_predicted
    (rows with prediction 1.0) and share, their part of the rows.
    """
    pairs = F.zip_with(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))),
                       F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(0))),
                       lambda a, b: F.when(a.isin(list(rules.exclude)), F.concat(a, F.lit(" "), b)))
    per_user = (scored.select("userid", (F.col("prediction") == 1.0).alias("_predicted"),
                              F.explode(F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))).alias("phrase"))
                .groupBy("phrase", "userid").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_predicted").alias("_p")))
    return (per_user.groupBy("phrase")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_users"), F.sum("_p").alias("n_predicted"))
            .withColumn("share", F.col("n_predicted") / F.col("n_rows")))
