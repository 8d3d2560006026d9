"""Importance resampling against the same sums done word by word."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from audiscope.llm import target_resampling

SCHEMA = "doc_id bigint, text string, score string, _place int, n_words int"


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(rows, target):
    docs = {i: plain_features(t) for i, t in rows}
    s, t = Counter(), Counter()
    for _, found in docs.values():
        s.update(found)
    for text in target:
        t.update(plain_features(text)[1])
    size_s, size_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    result = {}
    for i, (_, found) in docs.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * size_s / ((s[b] + 1) * size_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        result[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in docs.items() if n >= 20), key=lambda i: (-result[i][2], i))
    for rank, i in enumerate(able[:25 * len(able) // 100], 1):
        result[i][3] = rank
    return {i: tuple(r) for i, r in result.items()}


def test_resampling_equals_brute_force(spark):
    draw = random.Random(2)
    words = ["Tee", "ärger", "日本", "x1", "İz", "the", "of", "don't", "a b", "\x7f", "K"]
    rows = [(i, draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(400)]
    # Odd texts: null, empty, without words, and a very long one.
    rows += [(400, None), (401, ""), (402, " .\n "), (403, "tee of " * 40_000)]
    target = [None, "", "Tee of the ärger", "tee tee x1"]
    docs = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in rows], SCHEMA)
    found = target_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_resample(rows, target)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text, "", 0, 0)] * 6 + [(None, text, "", 0, 0)] * 2, SCHEMA)
    assert target_resampling.resample(empty, docs).count() == 0
    rows = target_resampling.resample(docs, empty).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert len({(r.doc_id, r.score) for r in rows}) == 2 and len(rows) == 8


def test_likeness_to_the_target_raises_the_share_drawn(spark):
    draw = random.Random(4)
    near, far = [f"n{i}" for i in range(50)], [f"f{i}" for i in range(50)]
    rows = [(i, " ".join(draw.choices(near if i % 4 == 0 else far, k=40)), "", 0, 0) for i in range(800)]
    target = spark.createDataFrame([(" ".join(draw.choices(near, k=40)),) for _ in range(50)], "text string")
    drawn = [r.doc_id for r in target_resampling.resample(spark.createDataFrame(rows, SCHEMA), target).collect() if r["rank"]]
    assert len(drawn) == 200 and sum(i % 4 == 0 for i in drawn) > 150
