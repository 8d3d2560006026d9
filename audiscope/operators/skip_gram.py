"""Skip-gram word vectors with negative sampling, learned in all partitions at once.

Every partition goes once through its own token lists with its own copy of the
vectors; Spark then takes the mean of the copies for each word.  A step learns
from some hundred tokens together, later from some thousand, and compares each
block of tokens only with its surroundings.  So time and memory grow with the
number of tokens, however many different words they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens of the first steps.  A step holds whole lists, so it may be larger; none is cut.
STEP_TOKENS = 256
#: Later steps hold this share of the tokens learned so far, up to a number that keeps them in the processor's cache.
STEP_SHARE = 1 / 200
MOST_STEP_TOKENS = 4096
#: Tokens that are compared with their surroundings in one matrix product.
BLOCK = 32
#: Tokens of a step that serve as negative samples for all of its words.
SHARED_NEGATIVES = 128
#: Negative samples that each pair of neighbours counts for.
NEGATIVES = 5
#: Largest change of a vector's element in a first step.
STEP_SIZE = 0.1


class _Vectors:
    """One vector per word, changed by steps that shrink with the changes the word has seen (AdaGrad)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.squares = np.full(len(values), 1e-8, np.float32)

    def add(self, words: np.ndarray, slope: np.ndarray) -> None:
        squares = self.squares[words] + np.einsum("ij,ij->i", slope, slope) / np.float32(slope.shape[1])
        self.squares[words] = squares
        self.values[words] += slope * (STEP_SIZE / np.sqrt(squares)).astype(np.float32)[:, None]


def _learn(inner: _Vectors, outer: _Vectors, ids: np.ndarray, lists: np.ndarray, window: int,
           random: np.random.Generator) -> None:
    """One step: words draw near to their neighbours of the same list and away from random words of the step.

    ``inner`` are the word vectors, ``outer`` those of words seen as neighbours.
    A neighbour at distance d counts (window + 1 - d) / window, its chance to lie
    in a window of random width.
    """
    n, size = len(ids), inner.values.shape[1]
    words, at, counts = np.unique(ids, return_inverse=True, return_counts=True)
    own_words, near_words = inner.values[words], outer.values[words]
    # Row i of ``around`` holds the places of block i with ``window`` places on either side.
    blocks, inside = -(-n // BLOCK), slice(window, window + BLOCK)
    around = np.arange(blocks)[:, None] * BLOCK + np.arange(BLOCK + 2 * window)
    place, text = np.zeros(blocks * BLOCK + 2 * window, np.int64), np.full(blocks * BLOCK + 2 * window, -1)
    place[window:window + n], text[window:window + n] = at, lists
    gap = np.abs(np.arange(BLOCK + 2 * window) - window - np.arange(BLOCK)[:, None])
    chance = np.where(gap > 0, np.maximum(window + 1 - gap, 0) / window, 0).astype(np.float32)
    text = text[around]
    weights = (text[:, inside, None] == text[:, None]) * chance
    weights[-1, n - (blocks - 1) * BLOCK:] = 0
    near = near_words[place[around]]
    own = own_words[place[around[:, inside]]]
    pull = _unlikely(own @ near.transpose(0, 2, 1), weights)
    own_slope = (pull @ near).reshape(-1, size)[:n]
    back = pull.transpose(0, 2, 1) @ own
    near_slope = np.zeros((len(place), size), np.float32)
    # Surroundings overlap only from one block to the next, so each of these parts holds a place once.
    for part in (slice(0, window), inside, slice(window + BLOCK, None)):
        near_slope[around[:, part]] += back[:, part]
    order, first = np.argsort(at, kind="stable"), np.cumsum(counts) - counts
    own_slope = np.add.reduceat(own_slope[order], first)
    near_slope = np.add.reduceat(near_slope[window:window + n][order], first)

    drawn, times = np.unique(at[random.integers(0, n, SHARED_NEGATIVES)], return_counts=True)
    pairs = np.bincount(at, weights.sum(axis=2).ravel()[:n], len(words))
    share = np.outer(pairs, times * (NEGATIVES / SHARED_NEGATIVES)).astype(np.float32)
    push = _unlikely(-own_words @ near_words[drawn].T, share)
    own_slope -= push @ near_words[drawn]
    near_slope[drawn] -= push.T @ own_words
    inner.add(words, own_slope)
    outer.add(words, near_slope)


def _unlikely(fit: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weights`` times one minus the logistic function of ``fit``, whose memory it takes."""
    np.minimum(fit, 80, out=fit)  # exp stays finite
    np.exp(fit, out=fit)
    fit += 1
    return np.divide(weights, fit, out=fit)


def word_vectors(rows: DataFrame, tokens_col: str, size: int, min_count: int, window: int, seed: int,
                 num_partitions: int) -> DataFrame:
    """word and vector (floats) of every token that ``rows`` hold at least ``min_count`` times.

    The vocabulary and its vectors must fit in each task.  ``rows`` are read
    twice, so pass a written table.
    """
    counted = (rows.select(F.explode(tokens_col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_count).select("word").orderBy("word").toArrow())
    vocabulary = counted["word"].combine_chunks()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = np.random.default_rng(seed).random((len(vocabulary), size), np.float32)
        inner, outer = _Vectors((start - 0.5) / size), _Vectors(np.zeros_like(start))
        seen, learned, random = np.zeros(len(vocabulary), bool), 0, np.random.default_rng(seed)
        for batch in batches:
            tokens = batch.column(0)
            # Each distinct token of the batch is looked up once.
            spelt = tokens.flatten().dictionary_encode()
            ids = pc.fill_null(pc.index_in(spelt.dictionary, value_set=vocabulary), -1).to_numpy()[spelt.indices.to_numpy()]
            known = ids >= 0
            ids = ids[known]
            lists = pc.list_parent_indices(tokens).to_numpy()[known]
            seen[ids] = True
            if not len(ids):
                continue
            ends = np.append(np.flatnonzero(np.diff(lists)) + 1, len(ids))
            at = 0
            while at < len(ids):
                step = min(max(STEP_TOKENS, int(learned * STEP_SHARE)), MOST_STEP_TOKENS)
                end = ends[min(np.searchsorted(ends, at + step), len(ends) - 1)]
                _learn(inner, outer, ids[at:end], lists[at:end], window, random)
                learned += end - at
                at = end
        words = np.flatnonzero(seen)
        for part in np.array_split(words, len(words) // 10_000 + 1):
            values = pa.array(inner.values[part].ravel())
            yield pa.RecordBatch.from_arrays(
                [vocabulary.take(pa.array(part)), pa.ListArray.from_arrays(np.arange(0, len(values) + 1, size, np.int32), values)],
                ["word", "vector"])

    copies = rows.select(tokens_col).where(F.size(tokens_col) > 0).repartition(num_partitions).mapInArrow(
        learn, "word string, vector array<float>")
    return copies.groupBy("word").agg(*(F.avg(F.col("vector")[i]).alias(f"_{i}") for i in range(size))).select(
        "word", F.array(*(F.col(f"_{i}").cast("float") for i in range(size))).alias("vector"))
