"""Run detection against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import pytest

from audiscope.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, runs int, start string"


def plain_runs(words, min_words=24, min_repeats=3):
    """Every run, from the definition: for each period the longest stretches that keep it."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(draw, n=250):
    """Texts of few different words with repetitions of all lengths, nested ones among them."""
    texts = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, "a a " * 30, "\u0085 x " * 40, "la " * 5000]
    for _ in range(n):
        words = []
        while len(words) < draw.choice([10, 60, 400]):
            unit = [draw.choice("abcde"[:draw.randint(1, 5)]) for _ in range(draw.randint(1, 45))]
            if draw.random() < 0.3:
                unit = unit * draw.randint(2, 4) + ["x"]
            words += unit * draw.randint(1, 7)
            words += [draw.choice("abcdefgh") for _ in range(draw.randint(0, 5))]
        texts.append(draw.choice([" ", "\n ", "\t"]).join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts(random.Random(5))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert len(rows) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        wanted = plain_runs(words) if len(words) < 2000 else [(0, 5000, 1)]
        assert [tuple(r) for r in rows[i].runs] == wanted, text
        assert rows[i].collapsed == plain_collapse(words, wanted)
        total += len(wanted)
    assert total > 300


@pytest.mark.parametrize("min_words, min_repeats", [(10, 3), (24, 4), (50, 5)])
def test_other_limits(min_words, min_repeats):
    texts = [t or "" for t in made_up_texts(random.Random(min_words), 60) if len(t or "") < 5000]
    found, _ = periodic_runs.runs_in_texts(texts, min_words, min_repeats)
    for text, runs in zip(texts, found):
        words = text.encode().split()
        assert [(r["start"], r["length"], r["period"]) for r in runs] == plain_runs(words, min_words, min_repeats)


def test_summary_names_the_most_repetitive_run(spark):
    text = "a b " * 13 + "x " + "c " * 26 + "y " + "d " * 26
    rows = [(1, text, 0, ""), (1, text, 0, ""), (2, None, 0, "")]
    first, again, none = periodic_runs.summarize_runs(
        periodic_runs.find_runs(spark.createDataFrame(rows, SCHEMA))).orderBy("doc_id").collect()
    assert first == again and first.n_runs == 3
    assert (first.start, first.length, first.period, first.exponent_milli) == (27, 26, 1, 26000)
    assert first.runs_sha256 == hashlib.sha256(b"0,26,2\n27,26,1\n54,26,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b x c y d").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, nothing, nothing)
    empty = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(empty)).count() == 0
