"""Clashing columns, repeated ids and large streams in corpus operators."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from audiscope.llm import language, mixing, range_coder, sharding, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, position string"


def made_up(spark):
    rows = [(i % 30 if i % 10 else None, f"text {i}", "en", "hot" if i % 3 else None, "x", "p") for i in range(100)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_hold_every_row_once(spark):
    docs, path = made_up(spark), tempfile.mkdtemp(prefix="shards-") + "/written"
    sharding.write_shards(docs, sharding.assign_shards(docs, n_shards=4), path)
    rows = spark.read.parquet(path).collect()
    assert sorted(r.text for r in rows) == sorted(f"text {i}" for i in range(100))
    assert len({(r.shard, r.slot) for r in rows}) == 100 and {r.shard for r in rows} == {0, 1, 2, 3}


def test_mix_replaces_a_column_of_the_name_it_adds(spark):
    mixed = mixing.in_mixed_order(made_up(spark), position="position")
    assert mixed.count() == 100 and dict(mixed.dtypes)["position"] == "bigint"


def test_streams_longer_than_the_lanes_round_trip(monkeypatch):
    monkeypatch.setattr(range_coder, "LANES", 3)
    ids = np.random.default_rng(1).integers(0, 500, 20 * 64 + 5)
    payloads = range_coder.encode(ids, 500, block=64)
    assert len(payloads) == 21 and (range_coder.decode(payloads, len(ids), 500, block=64) == ids).all()


def test_rare_languages_are_learned_whole(spark):
    # Made-up words, one language with a thousand times more documents than the other.
    rows = [(i, "bolmer tarn wisk", "xa") for i in range(3000)] + [(9000 + i, "pruv olleth", "xb") for i in range(3)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), fit_rows=60)
    assert model.languages == ["xa", "xb"] and set(model.words.row) == {"bolmer", "tarn", "wisk", "pruv", "olleth"}
    assert model.predict(["pruv pruv", "wisk"])[0] == ["xb", "xa"]


def test_equal_texts_with_both_labels_count_as_toxic(spark):
    # "grumbold" is a made-up insult.
    rows = spark.createDataFrame([(i, f"grumbold w{i // 2}") for i in range(40)] + [(99, "friend")], "doc_id int, text string")
    model = toxicity.fit_toxicity(rows, rows.select("doc_id", ((F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 90)).cast("int").alias("toxic")))
    assert model.terms == ["grumbold"] and model.scores(["grumbold"])[0] > 0.7


def test_pipeline_runs_from_documents_to_samples(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = {r.doc_id for r in rows.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count() and kept <= {r.doc_id for r in docs.collect()}
    assert rows.where("NOT restored").isEmpty()
    copies = docs.join(rows.select("doc_id").distinct(), "doc_id").groupBy("text").count().where("count > 1")
    assert copies.isEmpty()
