"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period``
words before it, for several periods on end.  Laid against itself, shifted by
its period, a run overlaps in a stretch of guaranteed length.  Every run
therefore shows up as a k-gram of that length that occurs again one period
later: those pairs of occurrences are the seeds, and each is extended along
its lag for as long as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiscope.llm.common import in_chunks

#: A run has at least this many words and repeats its period at least this often.
MIN_WORDS = 24
MIN_REPEATS = 3

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def guaranteed_overlap(min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> int:
    """How many words any run shares with itself, shifted by its period, at the least."""
    return min(max(min_words - period, (min_repeats - 1) * period) for period in range(1, min_words + 1))


class RepeatedGrams:
    """The k-grams that occur more than once in their text, for growing k.

    ``name`` holds a number for the k-gram at each position, equal for equal
    ones of the same text, and -1 where the k-gram occurs only once.  A longer
    gram can only repeat where its parts do, so ordinary text drops out early.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.size = 1
        self.name = np.full(len(words), -1)
        self.at = np.arange(len(words))
        self._keep(self.at, words)

    def _keep(self, at: np.ndarray, keys: np.ndarray) -> None:
        _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[name] > 1
        self.name[self.at] = -1
        self.at = at[again]
        self.name[self.at] = name[again]

    def grow(self, size: int) -> None:
        """Go on to grams of ``size`` words."""
        while self.size < size:
            step = min(self.size, size - self.size)
            at = self.at[self.at < len(self.name) - step]
            at = at[self.name[at + step] >= 0]
            keys = self.name[at] * len(self.name) + self.name[at + step]
            self.size += step
            self._keep(at, keys)

    def next_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose gram occurs again, and how many words later it does so first."""
        order = self.at[np.argsort(self.name[self.at], kind="stable")]
        same = self.name[order[1:]] == self.name[order[:-1]]
        return order[:-1][same], np.diff(order)[same]


def _agreement(words: np.ndarray, at: int, lag: int) -> int:
    """The first position from ``at`` on whose word differs from the one ``lag`` words later."""
    width = 64
    while at + lag < len(words):
        later = words[at + lag:at + lag + width]
        differs = words[at:at + len(later)] != later
        if differs.any():
            return at + int(differs.argmax())
        at += len(later)
        width *= 2
    return at


def runs_of(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS,
            min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Every run (start, length, period) in the word numbers of many texts in a row.

    ``text`` numbers the text of each word; no run crosses from one to the next.
    A k-gram at least as long as the period cannot occur again sooner than one
    period later, so the next occurrence is the only one to look at.  Longer
    periods guarantee a longer overlap, so k doubles from round to round.
    """
    if min_repeats < 3:
        raise ValueError("a run repeats its period at least three times")
    # Words of different texts are different words here.
    own = words + text * (words.max(initial=0) + 1)
    grams = RepeatedGrams(own)
    found = []
    shorter, size = 0, guaranteed_overlap(min_words, min_repeats)
    while len(grams.at):
        grams.grow(size)
        at, lags = grams.next_occurrences()
        fits = (lags > shorter) & (lags <= size)
        at, lags = at[fits], lags[fits]
        order = np.lexsort((at, lags))
        at, lags = at[order], lags[order]
        cuts = np.flatnonzero(np.diff(lags)) + 1
        for seeds, lag in zip(np.split(at, cuts), lags[np.r_[0, cuts]].tolist() if len(lags) else ()):
            # How far this lag is covered; seeds before that belong to the stretch already extended.
            covered, seed = -1, 0
            while seed < len(seeds):
                start = int(seeds[seed])
                while start > covered + 1 and own[start - 1] == own[start - 1 + lag]:
                    start -= 1
                covered = _agreement(own, int(seeds[seed]) + size, lag)
                length = covered - start + lag
                if length >= max(min_words, min_repeats * lag):
                    found.append((start, length, lag))
                seed = int(np.searchsorted(seeds, covered))
        shorter, size = size, size * 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_in_texts(texts: list[str], min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words with every repetition after the first period left out."""
    # Bytes are split at ASCII white space only.
    split = [text.encode().split() for text in texts]
    words = [word for own in split for word in own]
    number = {word: i for i, word in enumerate(set(words))}
    sizes = np.array([len(own) for own in split])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    runs: list[list[dict]] = [[] for _ in texts]
    repeated: dict[int, np.ndarray] = {}
    for start, length, period in runs_of(codes, np.repeat(np.arange(len(texts)), sizes), min_words, min_repeats):
        text = int(np.searchsorted(ends, start, side="right"))
        begin = start - int(starts[text])
        runs[text].append({"start": begin, "length": length, "period": period})
        repeated.setdefault(text, np.zeros(sizes[text], bool))[begin + period:begin + length] = True
    collapsed = [b" ".join([w for w, drop in zip(own, repeated[i].tolist()) if not drop] if i in repeated else own)
                 for i, own in enumerate(split)]
    return runs, collapsed


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """doc_id, runs and collapsed of every row of ``docs`` (doc_id, text, ...).

    Words are split at ASCII white space and numbered from 0.  ``runs`` lists
    every run that no neighbouring word extends, with its smallest period, by
    start and period.  ``collapsed`` is the text's words joined by one space,
    without those that a run repeats after its first period.  A null, empty or
    blank text has no runs and collapses to an empty text.  Each row is treated
    on its own, so repeated rows, other columns and an empty table need no care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_chunks(t.as_py() for t in batch["text"]):
                runs, collapsed = runs_in_texts(texts, min_words, min_repeats)
                yield pa.record_batch(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(runs, pa.list_(_RUN_TYPE)),
                     pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs {RUNS}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per row of ``find_runs``: how many runs, the most repetitive one, and digests.

    The most repetitive run has the greatest length / period; ties go to the
    smallest start, then period.  Without runs its columns are null.
    ``exponent_milli`` is that ratio in thousandths, rounded down.
    ``runs_sha256`` digests one line ``start,length,period`` per run, and
    ``collapsed_sha256`` the collapsed text.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("_best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"),
                    (-F.col("_best.period")).alias("period"),
                    F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
