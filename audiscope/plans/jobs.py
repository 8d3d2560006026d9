"""The audience job as a chain of steps that write tables and models.

comment_cleaning_job -> comment_labelling_job -> training_set_job ->
model_selection_job -> unknown_scoring_job -> owner_fraction_job,
owner_terms_job, owner_creators_job, audience_user_list_job.

Every step takes its inputs as DataFrames (or fitted models) and an output
folder, writes its result there and returns it read back from storage,
which also cuts the lineage for the next step.  ``AudienceRun`` ties the
steps to one folder: a step whose output is already written in that folder
is read instead of recomputed, so later reports reuse the trained models.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from copy import copy

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope import config
from audiscope.functions.rules import NEGATIVE, POSITIVE, UNKNOWN, RuleSet
from audiscope.functions.text import stop_words, without_stop_words
from audiscope.operators import audience, cleaning, evaluation, labelling, models, sampling, terms
from audiscope.plans.base import rule_set
from audiscope.plans.csv_ingest import ingest_job
from audiscope.session import work_path
from audiscope.sources.tables import COMMENTS, CSV_LINES, read_comments, read_csv_lines, table_state

COMMENT_COLS = ("creator_name", "userid", "comment")
SAMPLE_KEY = ("row_key", "creator_name", "userid", "comment")


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` if a write of it completed (its _SUCCESS marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _model_saved(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved at ``path``; its data, written last, tells."""
    try:
        spark.read.text(f"{path}/data/_SUCCESS")
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


# Steps -----------------------------------------------------------------------

def comment_cleaning_job(raw: DataFrame, out: str) -> DataFrame:
    """Profile the raw rows, then write the cleaned comments.

    Writes ``out/raw_profile`` (column, type, nulls, rows) and
    ``out/cleaned`` (creator_name, userid, comment, row_key).
    """
    cleaning.column_profile(raw).write.mode("overwrite").parquet(f"{out}/raw_profile")
    return write_table(cleaning.clean_comments(raw, with_row_key=True), f"{out}/cleaned")


def comment_labelling_job(cleaned: DataFrame, rules: RuleSet, out: str) -> DataFrame:
    """Label and tokenize cleaned comments; writes ``out/labelled``."""
    labelled = labelling.label_comments(cleaned, rules, with_tokens=True)
    return write_table(labelled, f"{out}/labelled")


def class_sizes(labelled: DataFrame) -> tuple[int, int]:
    got = labelled.agg(F.count_if(F.col("cohort") == POSITIVE).alias("p"),
                       F.count_if(F.col("cohort") == NEGATIVE).alias("n")).first()
    return int(got["p"]), int(got["n"])


def trainable_sizes(labelled: DataFrame) -> tuple[int, int]:
    """The numbers of positive and negative rows; fails naming the class that has none."""
    sizes = class_sizes(labelled)
    for n, name in zip(sizes, (POSITIVE, NEGATIVE)):
        if n == 0:
            raise ValueError(f"training set needs {name} rows, and the rules found none")
    return sizes


def word_vectors_job(labelled: DataFrame, out: str, **params) -> models.Word2VecModel:
    """Fit word vectors on the tokens of all cleaned rows; saves ``out/word_vectors``."""
    model = models.fit_word_vectors(labelled, **params)
    model.write().overwrite().save(f"{out}/word_vectors")
    return model


def training_set_job(labelled: DataFrame, w2v: models.Word2VecModel, out: str,
                     ratio: int = config.NEGATIVE_RATIO, seed: int = config.SEED) -> DataFrame:
    """All positive rows (label 1) and min(ratio x P, N) random negatives (label 0).

    Writes ``out/training_set`` with features; fails naming the missing
    class when there are no positives or no negatives.
    """
    n_pos, n_neg = trainable_sizes(labelled)
    positives = labelled.where(F.col("cohort") == POSITIVE)
    negatives = sampling.downsample_negatives(labelled.where(F.col("cohort") == NEGATIVE), n_pos, ratio, seed,
                                              key_cols=SAMPLE_KEY, n_negative=n_neg)
    rows = positives.unionByName(negatives).select(
        *COMMENT_COLS, "row_key", "tokens", F.col("is_positive").cast("int").alias("label"))
    embedded = models.embed(w2v, rows).drop("tokens")
    return write_table(embedded, f"{out}/training_set")


def split_training_set(training: DataFrame, train_fraction: float = config.TRAIN_FRACTION,
                       seed: int = config.SEED) -> tuple[DataFrame, DataFrame]:
    split = sampling.train_test_split(training, train_fraction, seed, key_cols=SAMPLE_KEY)
    return split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "test").drop("split")


def fit_model_job(name: str, train: DataFrame, out: str):
    """Fit one classifier on the training part; saves ``out/models/<name>``."""
    model = models.FITTERS[name](train)
    model.write().overwrite().save(f"{out}/models/{name}")
    return model


def score_holdout_job(name: str, model, test: DataFrame, out: str) -> DataFrame:
    """Score the test part with one model; writes ``out/holdout/<name>``."""
    scored = models.score(model, test).select(*COMMENT_COLS, "row_key", "label", "score", "prediction")
    return write_table(scored, f"{out}/holdout/{name}")


def holdout_metrics(name: str, scored: DataFrame) -> DataFrame:
    """One row of hold-out metrics for a model: counts, rates and exact AUC."""
    counts = evaluation.metrics_from_counts(evaluation.confusion_matrix(scored))
    auc = evaluation.roc_auc(scored).select("auc").scalar()
    return counts.select(F.lit(name).alias("model"), "tp", "fp", "tn", "fn", "accuracy", "precision", "recall",
                         auc.alias("auc"))


def unknown_scoring_job(labelled: DataFrame, w2v: models.Word2VecModel, model, out: str) -> DataFrame:
    """Score every unknown row; writes ``out/scored_unknown``."""
    unknown = labelled.where(F.col("cohort") == UNKNOWN).select(*COMMENT_COLS, "row_key", "tokens")
    scored = models.score(model, models.embed(w2v, unknown))
    return write_table(scored.select(*COMMENT_COLS, "row_key", "tokens", "score", "prediction"),
                  f"{out}/scored_unknown")


def owner_rows(labelled: DataFrame, scored: DataFrame) -> DataFrame:
    """Audience rows with tokens: positive rows plus predicted unknown rows."""
    cols = (*COMMENT_COLS, "tokens")
    return (labelled.where(F.col("cohort") == POSITIVE).select(*cols)
            .unionByName(scored.where(F.col("prediction") == 1.0).select(*cols)))


# A run over one copy of the tables -----------------------------------------

class AudienceRun:
    """The steps over one tables folder, written to a folder of their own below ``out``.

    That folder is named after the state of the input files, the rules and
    the settings.  A later run with the same inputs reads what is there; any
    change of them gives a new folder and fresh results.  By default ``out``
    is a folder of the application below the shared checkpoint folder.
    ``scorer`` names the classifier that scores the unknown comments; what
    follows from its scores lies in a folder of its name.  With ``from_csv``
    the comments are the good records of the CSV exports in the tables folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out: str | None = None,
                 rules: str = config.DEFAULT_RULE_SET, scorer: str = models.BOOSTED_TREES, from_csv: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rules_name = rules
        self.scorer = scorer
        self.from_csv = from_csv
        self.base: AudienceRun | None = None
        self.rows: DataFrame | None = None
        settings = {k: v for k, v in vars(config).items() if k.isupper()}
        source = CSV_LINES if from_csv else COMMENTS
        state = [source, table_state(spark, tables_dir, source), self.rules(), sorted(settings.items())]
        tag = hashlib.sha1(repr(state).encode()).hexdigest()[:12]
        self.out = f"{(out or work_path(spark)).rstrip('/')}/audience-{tag}"

    def under_rules(self, name: str) -> AudienceRun:
        """The same job under another rule set; it shares this run's cleaned comments and word vectors."""
        run = copy(self)
        run.base, run.rules_name = self, name
        run.out = f"{self.out}/rules-{hashlib.sha1(repr(run.rules()).encode()).hexdigest()[:12]}"
        return run

    def over(self, name: str, labelled: DataFrame) -> AudienceRun:
        """The steps from word vectors on over other labelled rows, written to the folder ``name`` of this run."""
        run = copy(self)
        run.base, run.rows, run.out = None, labelled, f"{self.out}/{name}"
        return run

    def scored_by(self, name: str) -> AudienceRun:
        """The same run with another classifier scoring the unknown comments."""
        run = copy(self)
        run.scorer = name
        return run

    def table(self, name: str, build) -> DataFrame:
        got = _read(self.spark, f"{self.out}/{name}")
        return got if got is not None else build()

    def rules(self) -> RuleSet:
        return rule_set(self.spark, self.tables_dir, self.rules_name)

    def comments(self) -> DataFrame:
        """The raw comments; those of CSV exports are written first, with their rejects beside them."""
        if not self.from_csv:
            return read_comments(self.spark, self.tables_dir)
        return self.table("ingest/comments", lambda: ingest_job(read_csv_lines(self.spark, self.tables_dir),
                                                                 f"{self.out}/ingest"))

    def cleaned(self) -> DataFrame:
        if self.base:
            return self.base.cleaned()
        return self.table("cleaned", lambda: comment_cleaning_job(self.comments(), self.out))

    def raw_profile(self) -> DataFrame:
        self.cleaned()
        return self.spark.read.parquet(f"{self.out}/raw_profile")

    def labelled(self) -> DataFrame:
        if self.rows is not None:
            return self.rows
        return self.table("labelled", lambda: comment_labelling_job(self.cleaned(), self.rules(), self.out))

    def word_vectors(self) -> models.Word2VecModel:
        if self.base:
            return self.base.word_vectors()
        path = f"{self.out}/word_vectors"
        if _model_saved(self.spark, path):
            return models.Word2VecModel.load(path)
        return word_vectors_job(self.labelled(), self.out)

    def training_set(self) -> DataFrame:
        return self.table("training_set", lambda: training_set_job(self.labelled(), self.word_vectors(), self.out))

    def split(self) -> tuple[DataFrame, DataFrame]:
        return split_training_set(self.training_set())

    def model(self, name: str):
        path = f"{self.out}/models/{name}"
        if _model_saved(self.spark, path):
            return models.MODEL_CLASSES[name].load(path)
        return fit_model_job(name, self.split()[0], self.out)

    def holdout(self, name: str) -> DataFrame:
        return self.table(f"holdout/{name}", lambda: score_holdout_job(name, self.model(name), self.split()[1],
                                                                         self.out))

    def model_metrics(self, parallelism: int = len(models.MODEL_NAMES)) -> DataFrame:
        """Hold-out metrics of the three classifiers.

        The classifiers are independent, so they are fitted, scored and
        evaluated from ``parallelism`` driver threads at once, as Spark ML's
        own model selection does; their jobs then share the cluster.
        """
        def build():
            self.split()
            self.word_vectors()

            def one(name: str) -> DataFrame:
                return holdout_metrics(name, self.holdout(name))

            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                rows = list(pool.map(one, models.MODEL_NAMES))
            out = rows[0]
            for row in rows[1:]:
                out = out.unionByName(row)
            return write_table(out, f"{self.out}/model_metrics")
        return self.table("model_metrics", build)

    def scored_unknown(self) -> DataFrame:
        return self.table(f"{self.scorer}/scored_unknown", lambda: unknown_scoring_job(
            self.labelled(), self.word_vectors(), self.model(self.scorer), f"{self.out}/{self.scorer}"))

    def owner_fraction(self) -> DataFrame:
        return self.table(f"{self.scorer}/owner_fraction", lambda: write_table(
            audience.audience_fraction(self.labelled(), self.scored_unknown()), f"{self.out}/{self.scorer}/owner_fraction"))

    def owner_terms(self) -> DataFrame:
        def build():
            rows = owner_rows(self.labelled(), self.scored_unknown())
            counts = terms.term_frequency(rows.withColumn("terms", without_stop_words("tokens", stop_words())))
            return write_table(terms.ranked_terms(counts), f"{self.out}/{self.scorer}/owner_terms")
        return self.table(f"{self.scorer}/owner_terms", build)

    def owner_creators(self) -> DataFrame:
        return self.table(f"{self.scorer}/owner_creators", lambda: write_table(
            audience.owner_creators(owner_rows(self.labelled(), self.scored_unknown())),
            f"{self.out}/{self.scorer}/owner_creators"))

    def audience_users(self) -> DataFrame:
        return self.table(f"{self.scorer}/audience_users", lambda: write_table(
            audience.audience_user_list(self.labelled(), self.scored_unknown()), f"{self.out}/{self.scorer}/audience_users"))
