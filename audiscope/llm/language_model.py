"""How likely a text is under a language model learned from the corpus.

A word's chance mixes three estimates: how often it follows the word before
it, how often it occurs at all, and the same small chance for every word
(deleted interpolation).  How far the first estimate can be trusted depends on
how often the word before was seen, so the mixture has weights for each range
of that frequency.  Expectation-maximisation learns them on documents whose
own counts are taken out of the estimates first.

The counts cover the whole corpus and grow with it, so no machine holds them.
Documents are packed into blocks.  A block asks once for each different word
and pair in it: the questions are shuffled by key, answered where all questions
about a key meet, and shuffled back to their block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.llm.common import bucket_of, in_chunks, read_documents, stored

#: Characters of text in a block.
BLOCK_CHARS = 16_000_000
#: Tokens whose questions are answered in one task, at most.
TOKENS_PER_SHARD = 4_000_000
#: One in this many learned documents teaches the mixture weights.
TUNING_FOLD = 20
#: Steps of expectation-maximisation.
ROUNDS = 60
#: Ranges of context frequency: powers of two.
RANGES = 48

LEARN, TUNE, SCORE = range(3)
_WORD = np.uint64(2**64 - 2)
_PAIR = np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """An array of 64-bit numbers, compressed: first bytes of all of them, then second bytes, and so on."""
    if not len(values):
        return b""
    if values.dtype != np.uint64:
        values = values.astype(np.int64)
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type = np.int64) -> np.ndarray:
    if not n:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


@dataclass
class _Packing:
    """A block while documents are added to it.  The end of a text is the word number 0."""

    words: dict[bytes, int] = field(default_factory=lambda: {b"": 0})
    tokens: list[np.ndarray] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    ids: list[pa.Array] = field(default_factory=list)
    chars: int = 0

    def add(self, texts: list[str], ids: pa.Array) -> None:
        # Of bytes, only ASCII letters are lowered, and only ASCII white space splits.
        split = [text.encode().lower().split() + [b""] for text in texts]
        words = list(chain.from_iterable(split))
        new = set(words) - self.words.keys()
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self.tokens.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        self.sizes += map(len, split)
        self.ids.append(ids)
        self.chars += sum(map(len, texts))

    def row(self, block: int, kind: int) -> pa.RecordBatch:
        import xxhash

        ids = pa.concat_arrays(self.ids)
        tokens = np.concatenate(self.tokens)
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        return pa.record_batch([
            pa.array([block]), pa.array([kind], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([_packed(np.array(self.sizes))], pa.binary()), pa.array([len(tokens)]), pa.array([_packed(tokens)], pa.binary()),
            pa.array([len(words)]), pa.array([_packed(words)], pa.binary())],
            names=["block", "kind", "doc_ids", "sizes", "n_tokens", "tokens", "n_words", "words"])


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, kind) as blocks of word numbers; a block holds documents of one kind."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing = [_Packing() for _ in range(3)]
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            kinds = np.asarray(batch["kind"])
            for kind in range(3):
                own, at = batch.take(pa.array(np.flatnonzero(kinds == kind))), 0
                for texts in in_chunks(t.as_py() for t in own["text"]):
                    packing[kind].add(texts, own["doc_id"].slice(at, len(texts)))
                    at += len(texts)
                    if packing[kind].chars >= BLOCK_CHARS:
                        yield packing[kind].row(made, kind)
                        packing[kind] = _Packing()
                        made += 1
        for kind, rest in enumerate(packing):
            if rest.sizes:
                yield rest.row(made + kind, kind)

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(pack, f"block bigint, kind int, doc_ids array<{ids}>, sizes binary, n_tokens bigint, "
                                 "tokens binary, n_words bigint, words binary")


class Block:
    """The tokens of a block and its different words and pairs, which are its questions.

    ``keys`` names them for all blocks alike, in ascending order: hashes that
    are even for words and odd for pairs.
    """

    def __init__(self, row: dict) -> None:
        self.words = _unpacked(row["words"], row["n_words"], np.uint64)
        self.tokens = _unpacked(row["tokens"], row["n_tokens"])
        # Each text ends with the same word, so the first word of a text follows that one.
        self.before = np.r_[0, self.tokens[:-1]]
        pairs, self.pair, n_pairs = np.unique(self.before * len(self.words) + self.tokens, return_inverse=True, return_counts=True)
        first, second = self.words[pairs // len(self.words)], self.words[pairs % len(self.words)]
        mixed = (first * _FACTOR ^ first >> np.uint64(31) ^ second) * _FACTOR
        keys = np.concatenate([self.words & _WORD, mixed ^ mixed >> np.uint64(32) | _PAIR])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.n = np.concatenate([np.bincount(self.tokens, minlength=len(self.words)), n_pairs])[self.order]

    def resolve(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of answers in the order of ``keys``: those for each token, the one before it, and the pair of both."""
        found = np.empty(len(answers), np.int64)
        found[self.order] = answers
        words, pairs = found[:len(self.words)], found[len(self.words):]
        return words[self.tokens], words[self.before], pairs[self.pair]


def count_grams(blocks: DataFrame, shards: int) -> DataFrame:
    """The answers to every block's questions: block, shard, tune, size, n, held_n and new_words.

    ``n`` packs how often each word or pair occurs in the learned documents,
    ``held_n`` (tuning blocks only) how many of these are in tuning documents.
    Their order is that of the block's keys, cut into ``shards`` ranges.
    ``new_words`` adds up to the number of different learned words.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                shard = ((block.keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=shards)).tolist()
                parts = list(zip(cuts, cuts[1:]))
                n = block.n if row["kind"] != SCORE else np.zeros_like(block.n)
                yield pa.record_batch([
                    pa.array(shard[cuts[:-1]]), pa.array([row["block"]] * len(parts)), pa.array([row["kind"] == TUNE] * len(parts)),
                    pa.array([b - a for a, b in parts]), pa.array([_packed(block.keys[a:b]) for a, b in parts], pa.binary()),
                    pa.array([_packed(n[a:b]) for a, b in parts], pa.binary())],
                    names=["shard", "block", "tune", "size", "keys", "n"])

    def answer(asked: pa.Table) -> pa.Table:
        sizes, tune = asked["size"].to_pylist(), asked["tune"].to_pylist()
        keys = np.concatenate([_unpacked(k.as_py(), s, np.uint64) for k, s in zip(asked["keys"], sizes)])
        n = np.concatenate([_unpacked(k.as_py(), s) for k, s in zip(asked["n"], sizes)])
        different, at = np.unique(keys, return_inverse=True)
        total = np.bincount(at, weights=n).astype(np.int64)
        held = np.bincount(at, weights=n * np.repeat(tune, sizes)).astype(np.int64)
        ends = np.cumsum(sizes).tolist()
        parts = [at[end - size:end] for end, size in zip(ends, sizes)]
        new = int(((total > 0) & (different & _PAIR == 0)).sum())
        return pa.table({
            "block": asked["block"], "shard": asked["shard"], "tune": asked["tune"], "size": asked["size"],
            "n": pa.array([_packed(total[p]) for p in parts], pa.binary()),
            "held_n": pa.array([_packed(held[p]) if t else None for p, t in zip(parts, tune)], pa.binary()),
            "new_words": pa.array([new] + [0] * (len(parts) - 1), pa.int64())})

    asked = blocks.mapInArrow(ask, "shard int, block bigint, tune boolean, size bigint, keys binary, n binary")
    return asked.groupBy("shard").applyInArrow(
        answer, "block bigint, shard int, tune boolean, size bigint, n binary, held_n binary, new_words bigint")


def _with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[dict, Block, dict[str, np.ndarray]], pa.Table],
                  schema: str) -> DataFrame:
    """``work`` on each block together with its answers."""
    def both(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        parts = found.sort_by("shard").to_pylist()
        counts = {name: np.concatenate([_unpacked(p[name], p["size"]) for p in parts])
                  for name in ("n", "held_n") if parts[0][name] is not None}
        return work(row, Block(row), counts)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


@dataclass
class Mixture:
    """Weights of the three estimates (pair, word, any word) for each range of context frequency."""

    n_tokens: int
    n_words: int
    weights: np.ndarray = field(default_factory=lambda: np.full((RANGES, 3), 1 / 3))

    @staticmethod
    def range_of(context: np.ndarray) -> np.ndarray:
        """The range of a context's frequency; unseen contexts have one of their own."""
        return np.minimum(np.frexp(context.astype(float))[1], RANGES - 1)

    def estimates(self, word: np.ndarray, context: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Relative frequencies: one row per token, one column per estimate."""
        return np.stack([pair / np.maximum(context, 1), word / max(self.n_tokens, 1),
                         np.full(len(word), 1 / (self.n_words + 1))], axis=1)

    def chance(self, word: np.ndarray, context: np.ndarray, pair: np.ndarray) -> np.ndarray:
        return (self.estimates(word, context, pair) * self.weights[self.range_of(context)]).sum(axis=1)

    def fit(self, kind: np.ndarray, n: np.ndarray, estimates: np.ndarray) -> None:
        """Learn from groups of ``n`` tokens with about equal ``estimates``, by expectation-maximisation.

        Each range starts from, and leans with the weight of one token on, the
        weights that suit all ranges together.
        """
        def climb(n: np.ndarray, estimates: np.ndarray, prior: np.ndarray) -> np.ndarray:
            weights = prior
            for _ in range(ROUNDS):
                share = estimates * weights
                share *= (n / share.sum(axis=1))[:, None]
                weights = (share.sum(axis=0) + prior) / (n.sum() + 1)
            return weights

        general = climb(n, estimates, np.full(3, 1 / 3))
        for own in range(RANGES):
            self.weights[own] = climb(n[kind == own], estimates[kind == own], general)
        # Nothing is known to follow an unseen context.
        self.weights[0, 0] = 0
        self.weights[0] /= self.weights[0].sum()


def fit_mixture(blocks: DataFrame, answers: DataFrame, model: Mixture, held_tokens: int) -> None:
    """Learn the weights of ``model`` on the tuning blocks, whose own counts are left out of the estimates.

    Tokens are grouped by range and by each estimate to half a power of two;
    only the groups, whose number is bounded, reach the driver.
    """
    rest = Mixture(model.n_tokens - held_tokens, model.n_words)

    def group(row: dict, block: Block, counts: dict[str, np.ndarray]) -> pa.Table:
        word, context, pair = block.resolve(counts["n"] - counts["held_n"])
        estimates = rest.estimates(word, context, pair)
        with np.errstate(divide="ignore"):
            level = np.maximum(np.round(2 * np.log2(estimates[:, :2])), -127).astype(np.int64) + 127
        names, at, n = np.unique((rest.range_of(context) * 128 + level[:, 0]) * 128 + level[:, 1], return_inverse=True, return_counts=True)
        return pa.table({"name": names, "n": n, **{c: np.bincount(at, weights=estimates[:, i]) for i, c in enumerate("abc")}})

    found = (_with_answers(blocks.where(F.col("kind") == TUNE), answers.where("tune"), group,
                           "name bigint, n bigint, a double, b double, c double")
             .groupBy("name").agg(*(F.sum(c).alias(c) for c in ("n", "a", "b", "c"))).orderBy("name").collect())
    if found:
        table = np.array(found, float)
        model.fit(table[:, 0].astype(np.int64) // 128**2, table[:, 1], table[:, 2:] / table[:, 1:2])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of every row of ``docs`` (doc_id, text, ...), learned from the rows where ``learn`` holds.

    Words are split at ASCII white space, with A-Z lowered, and the end of a
    text counts as one more token.  Returns doc_id, n_tokens, n_known (tokens
    that occur in learned texts), train_tokens (tokens of all learned texts),
    base_score (single words, each count raised by one half) and score (the
    mixture).  A null text counts as empty and has the end token alone.  Rows
    are scored and learned one by one, repeated ones and ones without doc_id
    too; where ``learn`` is null a row is not learned.  Without learned rows
    every word has the same chance.  Other columns are ignored.  Words are told
    apart by 63-bit hashes.
    """
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(TUNING_FOLD)) == 0
    kind = F.when(learn, F.when(tuning, TUNE).otherwise(LEARN)).otherwise(SCORE)
    blocks = stored(pack_blocks(docs.select("doc_id", "text", kind.alias("kind"))))
    tokens = dict(blocks.groupBy("kind").agg(F.sum("n_tokens")).collect())
    answers = stored(count_grams(blocks, sum(tokens.values()) // TOKENS_PER_SHARD + 1))
    held = tokens.get(TUNE, 0)
    model = Mixture(tokens.get(LEARN, 0) + held, answers.agg(F.sum("new_words")).first()[0] or 0)
    fit_mixture(blocks, answers, model, held)

    def score(row: dict, block: Block, counts: dict[str, np.ndarray]) -> pa.Table:
        word, context, pair = block.resolve(counts["n"])
        starts = np.r_[0, np.cumsum(_unpacked(row["sizes"], len(row["doc_ids"])))]
        base = np.log10((word + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
        sums = [np.add.reduceat(x, starts[:-1]) for x in (word > 0, base, np.log10(model.chance(word, context, pair)))]
        return pa.table({"doc_id": pa.array(row["doc_ids"], ids), "n_tokens": np.diff(starts), "n_known": sums[0].astype(np.int64),
                         "train_tokens": np.full(len(starts) - 1, model.n_tokens), "base_score": sums[1], "score": sums[2]})

    from pyspark.sql.pandas.types import to_arrow_type

    # The type of doc_id, as Arrow and as Spark name it.
    ids = to_arrow_type(docs.schema["doc_id"].dataType)
    name = docs.schema["doc_id"].dataType.simpleString()
    return _with_answers(blocks, answers, score, f"doc_id {name}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                                 "base_score double, score double")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-likelihood of every document; a fifth of the documents is held out from learning."""
    held_out = bucket_of(F.col("doc_id"), 5) == 1
    scores = score_texts(read_documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
