"""Reports over the comment tables.

Each function takes a session and the folder that holds the tables and
returns a DataFrame; nothing is collected.  They compose the operators of
``audiscope.operators`` and are what a scheduled job or a notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.config import BERNOULLI_FRACTION, NEGATIVE_RATIO, SAMPLE_ROWS, SEED, TRAIN_FRACTION
from audiscope.functions import text
from audiscope.functions.rules import NEGATIVE, POSITIVE
from audiscope.operators import audience, cleaning, labelling, profiling, sampling, sketches, terms
from audiscope.plans.base import cleaned, labelled, rule_set, rule_sets
from audiscope.session import checkpoint_dir
from audiscope.sources.tables import read_comments

COMMENT_COLS = ("creator_name", "userid", "comment")
# Columns that tell cleaned rows apart for random draws: row_key hashes the
# text before lower-casing, so case-only copies are separate draws.
SAMPLE_KEY = ("row_key", "creator_name", "userid", "comment")


# Raw rows -------------------------------------------------------------------

def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that have a user and a comment text."""
    return cleaning.drop_null_rows(read_comments(spark, tables_dir))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with exact five-column repeats removed."""
    return cleaning.dedup_rows(read_comments(spark, tables_dir))


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its comment lower-cased."""
    raw = read_comments(spark, tables_dir).select(*COMMENT_COLS)
    return cleaning.lowercase_text(raw)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before cleaning, with user and text, and after cleaning."""
    return cleaning.row_counts(read_comments(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of every raw column."""
    return cleaning.column_profile(read_comments(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats, re-sent rows and case-only copies among raw rows."""
    return cleaning.duplicate_report(read_comments(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per arrival-delay bucket, to size a stream's wait for stragglers."""
    return cleaning.late_arrival_profile(read_comments(spark, tables_dir))


def positive_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, text lower-cased, flagged with is_positive."""
    raw = cleaning.lowercase_text(read_comments(spark, tables_dir).select(*COMMENT_COLS))
    return labelling.flag_positive(raw, rule_set(spark, tables_dir))


def negative_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, text lower-cased, flagged with is_negative."""
    raw = cleaning.lowercase_text(read_comments(spark, tables_dir).select(*COMMENT_COLS))
    return labelling.flag_negative(raw, rule_set(spark, tables_dir))


# Cleaned and labelled rows -------------------------------------------------

def clean_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned comments: creator_name, userid, lower-cased comment."""
    return cleaned(spark, tables_dir)


def labelled_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows the rules label, with cohort 'positive' or 'negative'."""
    rows = labelling.labelled_cohorts(labelled(spark, tables_dir))
    return rows.select(*COMMENT_COLS, "cohort")


def unknown_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows that neither rule labels."""
    return labelling.unknown_cohort(labelled(spark, tables_dir)).select(*COMMENT_COLS)


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with label 1 for positive and 0 for negative."""
    return labelling.encode_label(labelled(spark, tables_dir)).select(*COMMENT_COLS, "label")


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per cohort."""
    return labelling.cohort_counts(labelled(spark, tables_dir))


def rule_set_labelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows and users under every rule set of the rules table."""
    return labelling.rule_set_labelling(cleaned(spark, tables_dir), rule_sets(spark, tables_dir))


def phrase_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users each owner phrase matches, to audit the rule."""
    return labelling.phrase_hit_counts(cleaned(spark, tables_dir), rule_set(spark, tables_dir))


def rule_creator_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators ranked by comments of self-declared owners, without a model."""
    return audience.rule_creator_ranking(labelled(spark, tables_dir))


# Profiles --------------------------------------------------------------------

def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commenters overall and among rule-labelled owners."""
    return profiling.distinct_users(labelled(spark, tables_dir))


def creator_owner_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creator: commenters, owners among them and the share."""
    return profiling.creator_owner_share(labelled(spark, tables_dir))


def creator_owner_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators ranked by how much more common owners are among their commenters."""
    return profiling.creator_owner_lift(labelled(spark, tables_dir))


def user_cohort_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commenter: comments per cohort, creators and owner flag."""
    return profiling.user_cohort_rollup(labelled(spark, tables_dir))


def creator_cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creator: comments in each cohort."""
    return profiling.creator_cohort_matrix(labelled(spark, tables_dir))


def comment_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment lengths in tokens per cohort."""
    return profiling.comment_length_profile(labelled(spark, tables_dir, with_tokens=True))


def daily_owner_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and owner comments per UTC day of writing."""
    return profiling.daily_owner_comments(read_comments(spark, tables_dir), rule_set(spark, tables_dir))


def monthly_owner_user_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commenters and owner share per UTC month of writing."""
    return profiling.monthly_owner_user_share(read_comments(spark, tables_dir), rule_set(spark, tables_dir))


# Tokens and terms ----------------------------------------------------------

def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with text, and their lower-case word tokens."""
    raw = read_comments(spark, tables_dir).select(*COMMENT_COLS).where(F.col("comment").isNotNull())
    return raw.withColumn("tokens", text.tokenize(F.col("comment")))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with text, and their tokens without stop words."""
    return terms.with_terms(tokenize(spark, tables_dir)).select(*COMMENT_COLS, "terms")


def _owner_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(spark, tables_dir, with_tokens=True).where(F.col("cohort") == POSITIVE)
    return terms.with_terms(rows)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term in owner comments."""
    return terms.term_frequency(_owner_rows(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 most frequent owner terms."""
    return terms.top_terms(term_frequency(spark, tables_dir), k)


def term_weights(spark: SparkSession, tables_dir: str, max_terms: int = 20_000) -> DataFrame:
    """Word-cloud weights of the most frequent owner terms."""
    return terms.term_weights(term_frequency(spark, tables_dir), max_terms)


def owner_term_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often owners use each term than non-owners."""
    rows = labelled(spark, tables_dir, with_tokens=True)
    return terms.owner_term_lift(terms.with_terms(rows))


def creator_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per creator, the ten terms most used in owner comments on its channel."""
    return terms.creator_top_terms(_owner_rows(spark, tables_dir), k)


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter owner terms with approximate counts, in bounded memory."""
    return sketches.heavy_hitters(_owner_rows(spark, tables_dir))


# Approximate profiles ------------------------------------------------------

def approx_distinct_users_per_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creator, estimated distinct commenters and owner commenters."""
    return sketches.approx_distinct_users_per_creator(labelled(spark, tables_dir))


def approx_token_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, approximate median, 90th and 99th percentile token counts."""
    return sketches.token_count_quantiles(labelled(spark, tables_dir, with_tokens=True))


# Samples -------------------------------------------------------------------

def _saved(rows: DataFrame) -> DataFrame:
    """Rows kept in the shared checkpoint folder, as a draw reads them more than once."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    """A uniform sample of exactly min(n, rows) cleaned comments."""
    rows = _saved(cleaned(spark, tables_dir, with_row_key=True))
    return sampling.sample_rows(rows, n, seed, key_cols=SAMPLE_KEY).select(*COMMENT_COLS)


def bernoulli_sample_rows(spark: SparkSession, tables_dir: str, fraction: float = BERNOULLI_FRACTION,
                          seed: int = SEED) -> DataFrame:
    """Each cleaned comment kept independently with probability 0.35."""
    rows = cleaned(spark, tables_dir, with_row_key=True)
    return sampling.bernoulli_sample(rows, fraction, seed, key_cols=SAMPLE_KEY).select(*COMMENT_COLS)


def _labelled_counts(rows: DataFrame) -> tuple[int, int]:
    got = rows.agg(F.count_if(F.col("cohort") == POSITIVE).alias("p"),
                   F.count_if(F.col("cohort") == NEGATIVE).alias("n")).first()
    return int(got["p"]), int(got["n"])


def downsample_negatives(spark: SparkSession, tables_dir: str, ratio: int = NEGATIVE_RATIO,
                         seed: int = SEED) -> DataFrame:
    """A uniform subset of non-owner comments twice the size of the owner cohort."""
    rows = _saved(labelled(spark, tables_dir, with_row_key=True))
    n_pos, n_neg = _labelled_counts(rows)
    negatives = rows.where(F.col("cohort") == NEGATIVE)
    return sampling.downsample_negatives(negatives, n_pos, ratio, seed, key_cols=SAMPLE_KEY,
                                         n_negative=n_neg).select(*COMMENT_COLS)


def balanced_cohort_counts(spark: SparkSession, tables_dir: str, ratio: int = NEGATIVE_RATIO) -> DataFrame:
    """Class sizes before and after balancing."""
    counts = labelling.cohort_counts(labelled(spark, tables_dir))
    wide = counts.agg(F.max(F.when(F.col("cohort") == POSITIVE, F.col("n_rows"))).alias("p"),
                      F.max(F.when(F.col("cohort") == NEGATIVE, F.col("n_rows"))).alias("n"))
    rows = F.array(
        F.struct(F.lit(1).alias("label"), F.col("p").alias("n_before"), F.col("p").alias("n_after")),
        F.struct(F.lit(0).alias("label"), F.col("n").alias("n_before"),
                 F.least(F.col("p") * ratio, F.col("n")).alias("n_after")),
    )
    return wide.select(F.inline(rows)).select(
        F.col("label").cast("int"), F.col("n_before").cast("bigint"), F.col("n_after").cast("bigint"))


def train_test_split(spark: SparkSession, tables_dir: str, train_fraction: float = TRAIN_FRACTION,
                     seed: int = SEED) -> DataFrame:
    """Labelled comments split at random into 'train' (80%) and 'test'."""
    rows = labelling.encode_label(labelled(spark, tables_dir, with_row_key=True))
    split = sampling.train_test_split(rows, train_fraction, seed, key_cols=SAMPLE_KEY)
    return split.select(*COMMENT_COLS, "label", "split")
