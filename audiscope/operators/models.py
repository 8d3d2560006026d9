"""Word vectors and classifiers of owner comments, from stock Spark ML.

Word2Vec learns a vector per token; a comment's features are the mean of
its tokens' vectors (Spark's Word2VecModel.transform: the sum of known word
vectors over the number of tokens, zeros for no tokens).  Three classifiers
separate positive from negative comments on those features.

Spark's Word2Vec gathers the vocabulary on the driver and trains on
``num_partitions`` partitions; raise ``min_count`` or ``num_partitions``
for very large vocabularies or corpora.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope import config
from audiscope.operators import skip_gram
from audiscope.session import scratch_path

LOGISTIC = "logistic"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
MODEL_NAMES = (LOGISTIC, RANDOM_FOREST, BOOSTED_TREES)
MODEL_CLASSES = {
    LOGISTIC: LogisticRegressionModel,
    RANDOM_FOREST: RandomForestClassificationModel,
    BOOSTED_TREES: GBTClassificationModel,
}


# Partitions that learn word vectors: each holds a copy of them, so more
# partitions cost memory and traffic while fewer cost time.  The number is fixed,
# so that a seed gives the same vectors on every cluster.
W2V_PARTITIONS = 32


def fit_word_vectors(rows: DataFrame, tokens_col: str = "tokens", size: int = config.VECTOR_SIZE,
                     min_count: int = 1, window: int = config.WINDOW_SIZE, seed: int = config.MODEL_SEED,
                     num_partitions: int = W2V_PARTITIONS) -> Word2VecModel:
    """Skip-gram word vectors over the token lists of ``rows``, as a model of Spark ML.

    The vocabulary is held on the driver and sent to every executor, as
    Spark's own Word2Vec does.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "word-vectors")
    # Spark ML makes such a model only by fitting or loading one: a model of one word is saved and its vectors replaced.
    one_word = spark.createDataFrame([(["word"] * max(min_count, 1),)], f"`{tokens_col}` array<string>")
    Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, seed=seed, numPartitions=1, inputCol=tokens_col,
             outputCol="_vector").fit(one_word).save(path)
    skip_gram.word_vectors(rows, tokens_col, size, min_count, window, seed, num_partitions).write.mode(
        "overwrite").parquet(f"{path}/data")
    return Word2VecModel.load(path)


def word_vectors(model: Word2VecModel) -> DataFrame:
    """The vocabulary with its vectors: word, vector (array of doubles)."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def embed(model: Word2VecModel, rows: DataFrame, tokens_col: str = "tokens",
          features_col: str = "features") -> DataFrame:
    """Add the mean word vector of each row's tokens as a double array."""
    model = model.copy().setInputCol(tokens_col).setOutputCol("_vector")
    return model.transform(rows).withColumn(features_col, vector_to_array("_vector")).drop("_vector")


def as_vectors(rows: DataFrame, features_col: str = "features") -> DataFrame:
    """Features as an ML vector column, for fitting and scoring."""
    return rows.withColumn("_features", array_to_vector(F.col(features_col)))


def fit_logistic(train: DataFrame, max_iter: int = config.LOGISTIC_MAX_ITER, reg: float = config.LOGISTIC_REG,
                 l1_ratio: float = config.LOGISTIC_L1_RATIO) -> LogisticRegressionModel:
    """Elastic-net logistic regression, intercept fitted, features standardised."""
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=max_iter, regParam=reg,
                            elasticNetParam=l1_ratio, fitIntercept=True, standardization=True)
    return lr.fit(as_vectors(train))


def fit_random_forest(train: DataFrame, trees: int = config.FOREST_TREES, depth: int = config.TREE_DEPTH,
                      seed: int = config.MODEL_SEED) -> RandomForestClassificationModel:
    """Random forest with Gini impurity and bootstrap samples."""
    rf = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth,
                                impurity="gini", bootstrap=True, seed=seed)
    return rf.fit(as_vectors(train))


def fit_boosted_trees(train: DataFrame, rounds: int = config.BOOSTED_ROUNDS, depth: int = config.TREE_DEPTH,
                      step: float = config.BOOSTED_STEP, seed: int = config.MODEL_SEED) -> GBTClassificationModel:
    """Gradient-boosted trees with logistic loss."""
    gbt = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=rounds, maxDepth=depth,
                        stepSize=step, lossType="logistic", seed=seed)
    return gbt.fit(as_vectors(train))


FITTERS = {LOGISTIC: fit_logistic, RANDOM_FOREST: fit_random_forest, BOOSTED_TREES: fit_boosted_trees}


def score(model, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add score (class-1 probability) and prediction (1.0 when score > threshold)."""
    scored = model.transform(as_vectors(rows))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    keep = [*rows.columns, "score"]
    return scored.select(*keep).withColumn(
        "prediction", F.when(F.col("score") > threshold, 1.0).otherwise(0.0))


def coefficients(model: LogisticRegressionModel) -> DataFrame:
    """name ('intercept', 'f0', ...) and weight of a logistic model."""
    spark = SparkSession.getActiveSession()
    rows = [("intercept", float(model.intercept))]
    rows += [(f"f{i}", float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "name string, weight double")


def importances(model) -> DataFrame:
    """feature index and normalised impurity-decrease importance of a tree model."""
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray()
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "feature int, importance double")
