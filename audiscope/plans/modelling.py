"""Reports of the modelling steps, built from one tables folder.

They run the steps of ``audiscope.plans.jobs`` through an ``AudienceRun``
whose outputs live in the application's folder below the shared checkpoint
folder, so that, say, the owner fraction reuses the boosted trees that
model selection trained.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.operators import audience, incremental, labelling, models, terms
from audiscope.operators.similar_terms import similar_terms
from audiscope.plans import insights, upkeep
from audiscope.plans.base import rule_sets
from audiscope.plans.jobs import COMMENT_COLS, AudienceRun, class_sizes, owner_rows
from audiscope.session import scratch_path
from audiscope.sources.tables import read_comments

#: Divides earlier from later comments in the jobs that add to, or look back at, earlier work.
CUT = datetime(2020, 1, 1, tzinfo=timezone.utc)


def comment_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile raw comments and write the cleaned comments table."""
    return AudienceRun(spark, tables_dir).cleaned().select(*COMMENT_COLS)


def comment_labelling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, tokenize and write the cleaned comments."""
    rows = AudienceRun(spark, tables_dir).labelled()
    return rows.select(*COMMENT_COLS, "is_positive", "is_negative", "tokens")


def fit_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned vocabulary with its 50-dimension vectors."""
    return models.word_vectors(AudienceRun(spark, tables_dir).word_vectors())


def embed_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned comment with the mean vector of its tokens."""
    run = AudienceRun(spark, tables_dir)
    rows = run.labelled().select(*COMMENT_COLS, "tokens")
    return models.embed(run.word_vectors(), rows).select(*COMMENT_COLS, "features")


def training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All owner comments and twice as many random non-owner comments, embedded."""
    return AudienceRun(spark, tables_dir).training_set().select(*COMMENT_COLS, "label", "features")


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the elastic-net logistic regression."""
    return models.coefficients(AudienceRun(spark, tables_dir).model(models.LOGISTIC))


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the 15-tree random forest."""
    return models.importances(AudienceRun(spark, tables_dir).model(models.RANDOM_FOREST))


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the gradient-boosted trees."""
    return models.importances(AudienceRun(spark, tables_dir).model(models.BOOSTED_TREES))


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test part scored by the boosted trees."""
    rows = AudienceRun(spark, tables_dir).holdout(models.BOOSTED_TREES)
    return rows.select(*COMMENT_COLS, "label", "score", "prediction")


def model_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out confusion counts, rates and AUC of the three classifiers."""
    return AudienceRun(spark, tables_dir).model_metrics()


def unknown_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unknown-cohort comment scored by the boosted trees."""
    return AudienceRun(spark, tables_dir).scored_unknown().select(*COMMENT_COLS, "score", "prediction")


def owner_fraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of commenters who own a cat or dog, rules plus model."""
    return AudienceRun(spark, tables_dir).owner_fraction()


def owner_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner and predicted-owner terms ranked by count."""
    return AudienceRun(spark, tables_dir).owner_terms()


def owner_creators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators ranked by owner and predicted-owner comments and commenters."""
    return AudienceRun(spark, tables_dir).owner_creators()


def audience_user_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commenters in the owner audience, for ad targeting."""
    return AudienceRun(spark, tables_dir).audience_users()


def creator_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each top creator's owner audience that also comments on each other creator."""
    run = AudienceRun(spark, tables_dir)
    return audience.audience_overlap(run.cleaned(), owner_rows(run.labelled(), run.scored_unknown()))


def phrase_precision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner phrase, the share of its matches that the boosted trees also take for owners."""
    run = AudienceRun(spark, tables_dir)
    matches = run.labelled().where("is_positive").select("comment", "tokens")
    scored = models.score(run.model(models.BOOSTED_TREES), models.embed(run.word_vectors(), matches))
    return labelling.phrase_precision(scored, run.rules())


def owner_fraction_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner fraction as each of the three classifiers gives it."""
    run = AudienceRun(spark, tables_dir)
    return reduce(DataFrame.unionByName, [
        run.scored_by(name).owner_fraction().select(F.lit(name).alias("model"), "*") for name in models.MODEL_NAMES])


def owner_share_by_rule_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner fraction under each rule set, with boosted trees trained for each.

    Where the rules leave a rule set's training part without one of the
    classes, nothing is predicted and the columns that need it are null.
    """
    base = AudienceRun(spark, tables_dir)
    rows = [spark.createDataFrame([], "rule_set string, n_users bigint, n_positive_users bigint, n_predicted_rows bigint, "
                                      "n_audience_users bigint, mixed_fraction double, user_fraction double")]
    for name in rule_sets(spark, tables_dir):
        run = base.under_rules(name)
        trained = all(class_sizes(run.labelled())) and run.split()[0].select("label").distinct().count() == 2
        if trained:
            shares = run.owner_fraction()
        else:
            nothing = run.labelled().limit(0).select("userid", "creator_name", F.lit(0.0).alias("prediction"))
            shares = audience.audience_fraction(run.labelled(), nothing)
            needs_model = ("n_predicted_rows", "n_audience_users", "mixed_fraction", "user_fraction")
            shares = shares.withColumns({c: F.lit(None).cast(shares.schema[c].dataType) for c in needs_model})
        rows.append(shares.select(F.lit(name).alias("rule_set"), "*"))
    return reduce(DataFrame.unionByName, rows)


def user_owner_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commenter classified as owner or not by a model of whole commenters."""
    return insights.scored_users(AudienceRun(spark, tables_dir))


def owner_fraction_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner share of commenters, corrected for the model's errors, with a 95% interval."""
    return insights.owner_fraction_interval(AudienceRun(spark, tables_dir))


def model_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated AUC of several settings of the three classifiers."""
    return insights.tuned_models(AudienceRun(spark, tables_dir))


def owner_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms of owners grouped into topics."""
    return insights.owner_topics(AudienceRun(spark, tables_dir))


def video_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commenters and owners among them for every video."""
    return insights.video_audience(AudienceRun(spark, tables_dir))


def owner_phrase_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases such as 'my husky' that the rules miss and the model links to owners."""
    run = AudienceRun(spark, tables_dir)
    return terms.phrase_candidates(run.scored_unknown(), run.rules())


def pet_type_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dog owners told from cat owners in the whole audience."""
    return insights.pet_types(AudienceRun(spark, tables_dir))


def owner_term_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which owners began to use a term clearly more or less often."""
    return insights.owner_term_changes(AudienceRun(spark, tables_dir))


def creator_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators that together reach half of the owner audience, each user counted once."""
    run = AudienceRun(spark, tables_dir)
    return audience.reach_plan(owner_rows(run.labelled(), run.scored_unknown()))


def creator_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators divided into communities that share many owners, to plan one campaign for each."""
    return insights.creator_communities(AudienceRun(spark, tables_dir))


def similar_owner_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each term of owner comments, the ten terms used most alike."""
    run = AudienceRun(spark, tables_dir)
    counts = terms.term_frequency(terms.with_terms(run.labelled().where("is_positive")))
    vectors = models.word_vectors(run.word_vectors()).withColumnRenamed("word", "term")
    return similar_terms(vectors.join(counts.select("term"), "term"))


def csv_owner_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from CSV exports: record and row counts with the owner fraction; every step is written."""
    run = AudienceRun(spark, tables_dir, from_csv=True)
    counts = run.comments().agg(F.count(F.lit(1)).alias("n_records")).crossJoin(
        run.cleaned().agg(F.count(F.lit(1)).alias("n_cleaned")))
    run.model_metrics()
    run.owner_terms()
    run.owner_creators()
    # Both sides are single rows of totals.
    return counts.crossJoin(run.owner_fraction())


def owner_audience_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job in one call, summarised as (section, item, value) rows.

    Sections: 'model' (hold-out AUC and accuracy per classifier),
    'fraction' (the owner shares), 'term' and 'creator' (each
    ranking, valued by count).
    """
    run = AudienceRun(spark, tables_dir)
    metrics = run.model_metrics()
    model_rows = metrics.select(F.lit("model").alias("section"), F.col("model").alias("item"),
                                F.col("auc").alias("value")).unionByName(
        metrics.select(F.lit("model").alias("section"), F.concat(F.col("model"), F.lit(".accuracy")).alias("item"),
                       F.col("accuracy").alias("value")))
    fraction = run.owner_fraction()
    fraction_rows = fraction.select(F.inline(F.array(
        F.struct(F.lit("fraction").alias("section"), F.lit("mixed_fraction").alias("item"),
                 F.col("mixed_fraction").alias("value")),
        F.struct(F.lit("fraction").alias("section"), F.lit("user_fraction").alias("item"),
                 F.col("user_fraction").alias("value")),
    )))
    term_rows = run.owner_terms().select(
        F.lit("term").alias("section"), F.col("term").alias("item"), F.col("n").cast("double").alias("value"))
    creator_rows = run.owner_creators().select(
        F.lit("creator").alias("section"), F.col("creator_name").alias("item"),
        F.col("n_comments").cast("double").alias("value"))
    return model_rows.unionByName(fraction_rows).unionByName(term_rows).unionByName(creator_rows)


def rule_echo_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the three classifiers do once the words of the phrase rules are hidden from them."""
    return upkeep.rule_echo(AudienceRun(spark, tables_dir))


def model_decay_job(spark: SparkSession, tables_dir: str, cut: datetime = CUT) -> DataFrame:
    """Month by month, how a model of the comments before ``cut`` does on later ones."""
    return upkeep.model_decay(AudienceRun(spark, tables_dir), cut)


def incremental_audience_job(spark: SparkSession, tables_dir: str, cut: datetime = CUT) -> DataFrame:
    """Audience of every creator, brought up to date with the comments that arrived since ``cut``."""
    return upkeep.incremental_audience(AudienceRun(spark, tables_dir), cut)


def incremental_cleaned_merge(spark: SparkSession, tables_dir: str, cut: datetime = CUT) -> DataFrame:
    """Cleaned table built from rows ingested before ``cut``, then the later
    rows merged in, insert-only; equals a full clean of the table."""
    raw = read_comments(spark, tables_dir)
    cut_at = F.lit(cut)
    path = scratch_path(spark, "cleaned-incremental")
    incremental.build_cleaned_table(raw.where(F.col("ingested_at") < cut_at), path)
    incremental.merge_new_rows(spark, path, raw.where(~(F.col("ingested_at") < cut_at)))
    return spark.read.parquet(path).select(*COMMENT_COLS)
