"""Token counts of whole texts for byte-level BPE, by rank-synchronous array merging.

Pre-tokens that were not seen before are laid out as one ragged array of
symbols.  In each pass every pre-token finds its lowest-ranked pair and
merges all of that pair's occurrences, for all pre-tokens at once.  What is
left when no pair has a rank are the tokens, and only their number is kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.llm.common import in_chunks, read_documents
from audiscope.llm.vocabulary import tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
#: Pre-tokens whose counts a Python worker remembers at one time.
REMEMBERED = 400_000

#: How byte-level BPE splits text: contractions, then words, numbers and signs with one leading space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE_RUN = re.compile(r" (?=\s|$)")
_NO_PAIR = np.int32(2**31 - 1)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairRanks:
    """The rank of symbol pairs, looked up for whole arrays in two hash tables.

    Pairs that share a slot of the first table go to the second, whose
    multiplier is drawn until no two of them meet there.
    """

    def __init__(self, keys: np.ndarray, bits: int = 20) -> None:
        self.shift = np.uint64(64 - bits)
        draw = np.random.default_rng(1)
        ranks = np.arange(len(keys), dtype=np.int32)
        self.tables = []
        while len(self.tables) < 2:
            factor = draw.integers(0, 2**64, dtype=np.uint64) | np.uint64(1)
            slot = self.slot(keys, factor)
            firsts = np.unique(slot, return_index=True)[1]
            if self.tables and len(firsts) < len(keys):
                continue
            held, rank = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32)
            held[slot[firsts]], rank[slot[firsts]] = keys[firsts], ranks[firsts]
            self.tables.append((factor, held, rank))
            keys, ranks = np.delete(keys, firsts), np.delete(ranks, firsts)

    def slot(self, keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (keys.view(np.uint64) * factor >> self.shift).view(np.int64)

    def rank(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), _NO_PAIR, np.int32)
        rest = np.flatnonzero(keys >= 0)
        for factor, held, rank in self.tables:
            slot = self.slot(keys[rest], factor)
            hit = held[slot] == keys[rest]
            found[rest[hit]] = rank[slot[hit]]
            rest = rest[~hit]
        return found


class BytePairCounter:
    """Counts the tokens of texts under one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if (spec["normalizer"], split.get("type"), split.get("add_prefix_space")) != (None, "ByteLevel", False):
            raise ValueError("the tokenizer file must hold plain byte-level BPE")
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, merged = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)))
        self.width = np.int64(max(vocab.values()) + 1)
        self.merged = merged
        self.pairs = PairRanks(left * self.width + right)
        self.first = np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.first[byte] = vocab[symbol]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    @cached_property
    def pattern(self):
        import regex

        return regex.compile(SPLIT)

    def parts(self, text: str) -> list[str]:
        """Pieces of ``text`` that can be split into pre-tokens on their own.

        A cut goes before a space that a visible character follows, which is
        where a pre-token always begins.
        """
        pieces = text.split(" ")
        if _SPACE_RUN.search(text):
            joined = [pieces[0]]
            for piece in pieces[1:]:
                if piece and not piece[0].isspace():
                    joined.append(" " + piece)
                else:
                    joined[-1] += " " + piece
            return joined
        return [pieces[0], *map(" ".__add__, pieces[1:])]

    def count_batch(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; special tokens in a text count as one."""
        special = [0] * len(texts)
        pieces: list[list[str]] = []
        for i, text in enumerate(texts):
            runs = [text]
            for mark in self.special:
                if mark in text:
                    runs = [part for run in runs for part in run.split(mark)]
            special[i] = len(runs) - 1
            pieces.append(self.parts(text) if len(runs) == 1 else [p for run in runs for p in self.parts(run)])
        if len(self.known) > REMEMBERED:
            # Parts that are still in use come back from the older half; the others are forgotten.
            self.known, self.older = {}, self.known
        new = set().union(*pieces) - self.known.keys()
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self.learn(list(new - again))
        get = self.known.__getitem__
        return [extra + sum(map(get, parts)) for extra, parts in zip(special, pieces)]

    def learn(self, parts: list[str]) -> None:
        if not parts:
            return
        words = [[part] if part[1:].isalpha() and (part[0] == " " or part[0].isalpha()) else self.pattern.findall(part) for part in parts]
        found = self.symbols_left([w for ws in words for w in ws])
        ends = np.cumsum([len(ws) for ws in words])
        totals = np.r_[0, np.cumsum(found)]
        self.known.update(zip(parts, (totals[ends] - totals[np.r_[0, ends[:-1]]]).tolist()))

    def symbols_left(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token, by merging the lowest-ranked pair of all of them together."""
        encoded = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        left = lengths.copy()
        word = np.repeat(np.arange(len(words)), lengths)
        symbol = self.first[np.frombuffer(b"".join(encoded), np.uint8)]
        while len(symbol) > 1:
            inside = word[1:] == word[:-1]
            key = np.where(inside, symbol[:-1] * self.width + symbol[1:], -1)
            rank = np.append(self.pairs.rank(key), _NO_PAIR)
            starts = np.flatnonzero(np.r_[True, ~inside])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbol)]))
            merge = np.flatnonzero((rank == lowest) & (rank < _NO_PAIR))
            if not len(merge):
                break
            # In a run of overlapping pairs (as in "aaaa") every second one merges, from the left.
            opens = np.r_[True, np.diff(merge) != 1]
            merge = merge[(merge - np.maximum.accumulate(np.where(opens, merge, 0))) % 2 == 0]
            symbol[merge] = self.merged[rank[merge]]
            left -= np.bincount(word[merge], minlength=len(left))
            keep = lowest < _NO_PAIR
            keep[merge + 1] = False
            symbol, word = symbol[keep], word[keep]
        return left


_counters: dict[str, BytePairCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs`` (doc_id, text, ...).

    ``tokenizer`` is the path of a byte-level BPE file on every worker.  A
    null or empty text has no tokens.  Each row is counted on its own, so
    repeated rows, other columns and an empty table need no care.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker process keeps the vocabulary and the counts it has learned for its next task.
        counter = _counters.get(tokenizer) or _counters.setdefault(tokenizer, BytePairCounter(tokenizer))
        for batch in batches:
            counts = [n for texts in in_chunks(_strings(batch["text"])) for n in counter.count_batch(texts)]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
            .mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint"))


def _strings(column: pa.Array) -> Iterable[str | None]:
    return (value.as_py() for value in column)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 512-token window."""
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
