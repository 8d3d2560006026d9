"""Word vectors and classifiers on made-up comments with a planted signal."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiscope.functions.text import tokenize
from audiscope.operators import evaluation, models, skip_gram


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up comments: owners mention leashes, vets and naps; others do not.
    rng = np.random.default_rng(3)
    owner_words = ["leash", "vet", "naps", "kibble", "walkies"]
    other_words = ["video", "great", "watch", "funny", "wow", "nice", "song"]
    rows = []
    for i in range(600):
        owner = i % 3 == 0
        words = list(rng.choice(owner_words if owner else other_words, size=6))
        text = ("my dog " if owner else "") + " ".join(words)
        rows.append((i, text, int(owner)))
    rows.append((600, "!!!", 0))
    df = spark.createDataFrame(rows, "id long, comment string, label int")
    return df.withColumn("tokens", tokenize(F.col("comment"))).persist()


@pytest.fixture(scope="module")
def w2v(corpus):
    return models.fit_word_vectors(corpus, size=10, num_partitions=1)


def test_vocabulary_is_the_distinct_tokens(corpus, w2v):
    vocab = {r.word for r in models.word_vectors(w2v).collect()}
    tokens = {t for r in corpus.select(F.explode("tokens").alias("t")).distinct().collect() for t in [r.t]}
    assert vocab == tokens


def test_words_used_alike_get_like_vectors(w2v):
    vectors = {r.word: np.array(r.vector) / np.linalg.norm(r.vector) for r in models.word_vectors(w2v).collect()}
    owner_words, other_words = ["leash", "vet", "naps", "kibble", "walkies"], ["video", "great", "watch", "funny", "wow"]
    for word in owner_words:
        near = [vectors[word] @ vectors[w] for w in owner_words if w != word]
        assert min(near) > max(vectors[word] @ vectors[w] for w in other_words)


def test_a_step_follows_the_skip_gram_loss(monkeypatch):
    monkeypatch.setattr(skip_gram, "NEGATIVES", 0)
    draw = np.random.default_rng(5)
    ids, lists, window = draw.integers(0, 30, 75), np.repeat(np.arange(5), [40, 1, 20, 2, 12]), 3
    vectors = [draw.normal(size=(30, 4)).astype(np.float32) for _ in range(2)]
    want = [np.zeros((30, 4)), np.zeros((30, 4))]
    for i, word in enumerate(ids):
        for j, near in enumerate(ids):
            if i != j and abs(i - j) <= window and lists[i] == lists[j]:
                pull = (window + 1 - abs(i - j)) / window / (1 + np.exp(vectors[0][word] @ vectors[1][near]))
                want[0][word] += pull * vectors[1][near]
                want[1][near] += pull * vectors[0][word]
    got = []
    monkeypatch.setattr(skip_gram._Vectors, "add", lambda self, words, slope: got.append((words, slope)))
    skip_gram._learn(*map(skip_gram._Vectors, vectors), ids, lists, window, draw)
    for (words, slope), full in zip(got, want, strict=True):
        assert np.allclose(slope, full[words], atol=1e-4)


def test_one_long_list_of_different_words_needs_little_memory():
    words = 6000
    vectors = [skip_gram._Vectors(np.ones((words, 8), np.float32)) for _ in range(2)]
    tracemalloc.start()
    skip_gram._learn(*vectors, np.arange(words), np.zeros(words, int), 5, np.random.default_rng(1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000


def test_rare_words_are_left_out_on_request(spark):
    rows = spark.createDataFrame([(["cat", "nap", "cat"],), (["nap"],), (["zoo"],), ([],)], "tokens array<string>")
    model = models.fit_word_vectors(rows, size=4, min_count=2)
    assert {r.word for r in models.word_vectors(model).collect()} == {"cat", "nap"}


def test_comment_vector_is_mean_of_word_vectors(corpus, w2v):
    vectors = {r.word: np.array(r.vector) for r in models.word_vectors(w2v).collect()}
    rows = models.embed(w2v, corpus).collect()
    for row in rows[:50] + [r for r in rows if r.comment == "!!!"]:
        want = np.mean([vectors[t] for t in row.tokens], axis=0) if row.tokens else np.zeros(10)
        assert np.allclose(np.array(row.features), want, atol=1e-6)
        assert len(row.features) == 10


@pytest.mark.parametrize("name", models.MODEL_NAMES)
def test_classifiers_separate_the_planted_signal(corpus, w2v, name):
    rows = models.embed(w2v, corpus)
    train = rows.where(F.col("id") % 5 != 0)
    test = rows.where(F.col("id") % 5 == 0)
    model = models.FITTERS[name](train)
    scored = models.score(model, test)
    auc = evaluation.roc_auc(scored).first().auc
    assert auc > 0.95
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_coefficient_and_importance_tables(corpus, w2v):
    rows = models.embed(w2v, corpus)
    lr = models.fit_logistic(rows)
    coef = models.coefficients(lr).collect()
    assert len(coef) == 11 and coef[0].name == "intercept"
    rf = models.fit_random_forest(rows)
    imp = [r.importance for r in models.importances(rf).collect()]
    assert len(imp) == 10 and min(imp) >= 0 and abs(sum(imp) - 1) < 1e-9
