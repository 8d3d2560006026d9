"""Draws the documents of a large corpus that look most like a small target set.

Texts are seen as bags of hashed words and word pairs.  A bucket gains weight
with how much more common it is in the target than in the corpus, a document
weighs the mean of its buckets, and Gumbel noise on that weight turns taking
the highest scores into a draw without replacement.

The texts of a batch are joined with a sentinel between them and read by one
regular expression.  The place of each word in the joined text tells its
document, so pairs that reach over a sentinel are known and left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.llm.common import in_chunks, read_documents, stored, with_position
from audiscope.sources.tables import read_table

BUCKETS = 10_000
#: Share of the eligible documents that is drawn, in percent, and how many words make a document eligible.
PERCENT = 25
MIN_WORDS = 20
SEED = 7

#: Words of UTF-8 text: ASCII letters and digits, and all that is not ASCII.
_WORDS = re.compile(rb"([0-9A-Za-z\x80-\xff]+)")
_SENTINEL = b"\n"


def hashed_features(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and text number of every feature of ``texts``, and the number of words of each text."""
    encoded = [text.encode().lower() for text in texts]
    # Splitting at a captured word gives gaps and words in turn, so their lengths add up to places.
    pieces = _WORDS.split(_SENTINEL.join(encoded))
    words = pieces[1::2]
    place = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))[:-1:2]
    ends = np.cumsum([len(text) + len(_SENTINEL) for text in encoded])
    text = np.searchsorted(ends, place, side="right")
    single = np.fromiter(map(crc32, words), np.int64, len(words))
    # The checksum of a pair goes on from that of its first word and a space.
    opened = map(crc32, [b" "] * len(words), single.tolist())
    pair = np.fromiter(map(crc32, words[1:], opened), np.int64, max(len(words) - 1, 0))
    inside = text[1:] == text[:-1]
    return (np.concatenate([single, pair[inside]]) % buckets, np.concatenate([text, text[1:][inside]]),
            np.bincount(text, minlength=len(texts)))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket; null counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in in_chunks(t.as_py() for t in batch["text"]):
                total += np.bincount(hashed_features(chunk, buckets)[0], minlength=buckets)
        yield pa.record_batch([pa.array(range(buckets), pa.int32()), pa.array(total)], names=["bucket", "n"])

    # One number per bucket reaches the driver, whatever the size of the table.
    rows = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency in each bucket, smoothed by one, rounded down."""
    size_corpus, size_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * size_corpus / ((s + 1) * size_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (floored mean gain; 0 without features) of every row of ``docs``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_chunks(t.as_py() for t in batch["text"]):
                bucket, text, n_words = hashed_features(texts, len(gains))
                n = np.bincount(text, minlength=len(texts))
                # Sums of whole numbers, exact in doubles.
                total = np.bincount(text, weights=gains[bucket], minlength=len(texts)).astype(np.int64)
                yield pa.record_batch(
                    [batch["doc_id"].slice(at, len(texts)), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                    names=["doc_id", "n_words", "n_features", "weight"])
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Rank the drawn rows of ``docs`` (doc_id, text, ...), those that resemble ``target`` (text, ...) first.

    Returns doc_id, n_features, weight, score and rank for every row.  Of the
    rows with at least ``min_words`` words, ``percent`` in a hundred are drawn
    (rounded down) and get ranks from 1, by score, then doc_id; all others
    have a null rank.  Null texts count as empty.  Noise depends on doc_id
    alone, so repeated rows get equal scores and ranks next to each other; a
    null doc_id is treated as an empty one and comes first among ties.  Other
    columns are ignored, and an empty table on either side is no error.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    scored = stored(importance_weights(docs, gains)
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
                    .withColumn("_short", F.col("n_words") < min_words))
    drawn = scored.where("NOT _short").count() * percent // 100
    # Eligible rows come first, so their position is their rank.
    placed = with_position(scored, [F.col("_short"), F.desc("score"), F.col("doc_id")], "_place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the ``benchmark`` texts."""
    return resample(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
