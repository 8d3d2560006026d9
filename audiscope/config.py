"""Defaults of the audience job.

The values below are those the owner-finding job has always used, so results
stay comparable from run to run.  Every operator takes them as arguments.
"""

from __future__ import annotations

# Extra stop words for owner term reports: words that every pet comment uses
# and that say nothing about the topic, in alphabetical order.
EXTRA_STOP_WORDS = (
    "also", "cat", "cats", "dog", "dogs", "dont", "get", "go", "got", "hes",
    "im", "ive", "kitty", "know", "like", "love", "much", "never", "one",
    "really", "see", "shes", "thin", "want",
)

# Phrase rule set used when none is named.
DEFAULT_RULE_SET = "pets"

# Seed of every random draw (sampling, balancing, splitting, models).
SEED = 2020

# Row cap of the modelling sample.
SAMPLE_ROWS = 2_000_000

# Share of rows kept by the Bernoulli sample, for estimates on part of the data.
BERNOULLI_FRACTION = 0.35

# Negatives kept per positive when balancing the training set.
NEGATIVE_RATIO = 2

# Share of labelled rows that goes to the training part.
TRAIN_FRACTION = 0.8

# Word vector size and context window.
VECTOR_SIZE = 50
WINDOW_SIZE = 5

# Model parameters.
LOGISTIC_MAX_ITER = 10
LOGISTIC_REG = 0.1
LOGISTIC_L1_RATIO = 0.8
FOREST_TREES = 15
TREE_DEPTH = 5
BOOSTED_ROUNDS = 10
BOOSTED_STEP = 0.1
MODEL_SEED = 7

# Bins of the approximate ROC evaluator.
ROC_BINS = 1000

# Topics of owner comments: their number, passes over the comments, and how many
# terms the model holds.
TOPICS = 10
TOPIC_ROUNDS = 20
TOPIC_VOCABULARY = 1 << 18

# Redraws of the users behind the interval of the owner share.
INTERVAL_DRAWS = 2000

# Cross-validation: folds, and the settings tried for each classifier, the
# default one first.
TUNING_FOLDS = 3
TUNING_SETTINGS = {
    "logistic": (
        {"reg": LOGISTIC_REG, "l1_ratio": LOGISTIC_L1_RATIO},
        {"reg": 0.01, "l1_ratio": LOGISTIC_L1_RATIO},
        {"reg": 0.01, "l1_ratio": 0.0},
    ),
    "random_forest": ({"trees": FOREST_TREES, "depth": TREE_DEPTH}, {"trees": 40, "depth": 8}),
    "boosted_trees": ({"rounds": BOOSTED_ROUNDS, "depth": TREE_DEPTH}, {"rounds": 20, "depth": 4}),
}
