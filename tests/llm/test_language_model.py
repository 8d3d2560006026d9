"""Language-model scores against the same mixture worked out with dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiscope.llm import language_model

SCHEMA = "doc_id bigint, text string, kind string, block int"
END = ""


def plain_tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [END]


def made_up_rows(n=400):
    """Texts in which the word before tells much about the next one, and odd ones."""
    draw = random.Random(6)
    rows = []
    for i in range(n):
        word, words = draw.randrange(200), []
        for _ in range(draw.randint(0, 60)):
            words.append(f"W{word}é")
            word = (word * 7 + draw.choice([0, 0, 0, 1, 2])) % 200 if draw.random() < 0.9 else draw.randrange(100_000)
        rows.append((i, draw.choice([" ", "\n\t"]).join(words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "w1é " * 30_000), (n + 4, "\u0085 never-seen")]


@pytest.fixture(scope="module")
def scored(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    found = language_model.score_texts(docs, F.col("doc_id") % 4 != 1)
    return rows, {r.doc_id: r for r in found.collect()}


def test_counts_and_base_score_equal_brute_force(scored):
    rows, found = scored
    counts = Counter(w for i, t in rows if i % 4 != 1 for w in plain_tokens(t))
    total, different = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for i, text in rows:
        words = plain_tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(base, rel=1e-9)


def test_context_helps_on_held_out_texts(scored):
    rows, found = scored
    held = [found[i] for i, text in rows if i % 4 == 1 and text]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in found.values())


def test_chances_mix_the_estimates_and_add_up_to_one():
    texts = [plain_tokens(t) for _, t in made_up_rows(60)[:60]]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([END] + t, t))
    model = language_model.Mixture(sum(words.values()), len(words))
    model.weights = np.random.default_rng(1).dirichlet([1, 1, 1], language_model.RANGES)
    for context in list(words)[:20]:
        listed = [*words, "unseen"]
        chance = model.chance(np.array([words[w] for w in listed]), np.full(len(listed), words[context]),
                              np.array([pairs[context, w] for w in listed]))
        assert chance.sum() == pytest.approx(1)


def test_weights_follow_the_better_estimate():
    model = language_model.Mixture(1000, 100)
    kind = np.array([1, 9, 9])
    model.fit(kind, np.array([500.0, 900, 100]), np.array([[0, 0.1, 0.01], [0.5, 0.001, 0.01], [0, 0.001, 0.01]]))
    assert model.weights[1].argmax() == 1 and model.weights[9].argmax() == 0
    assert np.allclose(model.weights.sum(axis=1), 1) and model.weights[0, 0] == 0


def test_small_shards_and_blocks_change_nothing(spark, scored, monkeypatch):
    rows, found = scored
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 3_000)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(2)
    for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect():
        assert tuple(r) == pytest.approx(tuple(found[r.doc_id]), rel=1e-9)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(1, "a b", "", 0)] * 3 + [(None, "a c", "", 0)], SCHEMA)
    taught = language_model.score_texts(rows, F.col("doc_id") == 1).collect()
    assert len(taught) == 4 and {r.train_tokens for r in taught} == {9} and len({r.score for r in taught}) == 2
    untaught = language_model.score_texts(rows, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in untaught} == {(0, 0)}
