"""Groups of equal texts where ids are missing or repeated, and the filters behind them.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from audiscope.llm import exact_dedup


def test_rows_without_an_id_count_in_their_group(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a  b"), (5, "a\tb"), (None, "c"), (None, "c"), (3, "d"), (3, "a b"), (None, "e")],
                                 "doc_id bigint, text string")
    found = Counter(tuple(r)[:4] for r in exact_dedup.group_copies(docs).collect())
    assert found == {(None, 3, 4, False): 1, (7, 3, 4, False): 1, (5, 3, 4, False): 1, (3, 3, 4, True): 1,
                     (None, None, 2, True): 2, (3, 3, 1, True): 1, (None, None, 1, True): 1}
    assert exact_dedup.drop_copies(docs).count() == 6


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_copies_equal_brute_force_with_and_without_a_broadcast(spark, broadcast):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("abc", k=draw.randint(0, 4))) for _ in range(300)] + ["hot text"] * 400
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        rows = exact_dedup.group_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sizes = Counter(texts)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {i: (texts.index(t), sizes[t]) for i, t in enumerate(texts)}


def test_a_partition_builds_one_filter(monkeypatch):
    draw = random.Random(2)
    values = [draw.choice([1, 2**63 - 1, -5, draw.getrandbits(40)]) for _ in range(1000)]
    batches = [pa.record_batch([pa.array(values[at:at + 90], pa.int64())], names=["fingerprint"]) for at in range(0, 1000, 90)]

    def counted(built):
        found = Counter()
        for run in built:
            for row in run.to_pylist():
                for low, n in zip(row["remainders"], row["counts"]):
                    found[int(np.uint64(row["quotient"] << 44 | low).astype(np.int64))] += n
        return found

    assert len(list(exact_dedup._build(iter(batches)))) == 1 and counted(exact_dedup._build(iter(batches))) == Counter(values)
    monkeypatch.setattr(exact_dedup, "FILTER_ROWS", 200)
    assert len(list(exact_dedup._build(iter(batches)))) > 1 and counted(exact_dedup._build(iter(batches))) == Counter(values)
