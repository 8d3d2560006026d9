"""Toxicity of whole texts by a learned lexicon, misspellings included.

The lexicon holds the words and stems that tell labelled toxic documents
from the others.  Words of a text are matched to it with up to one edit.
Each matched word is evidence as strong as documents with it were toxic in
training, and the log-odds of all matches of a text add up.  Matches count
less where the words around them show that they are quoted, not said.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from audiscope.llm.common import bucket_of, drawn_by_id, in_chunks, read_documents, stored
from audiscope.llm.fuzzy_lexicon import FuzzyLexicon
from audiscope.sources.tables import read_table

#: Labelled documents that the lexicon is learned from, about.
FIT_ROWS = 15_000
THRESHOLD = 0.7
#: A term is learned from this many toxic documents at least, and this share of the documents with it being toxic.
MIN_SUPPORT = 3
MIN_PRECISION = 0.7
STEM_LETTERS = (4, 5, 6, 7)
#: Words looked at on either side of a term.
WINDOW = 6
QUOTED_WEIGHT = 0.6
REPORTED_WEIGHT = 0.9
QUOTE_MARKS = '"“”„«»'
#: Words that announce what someone else said.
REPORTING = frozenset("said says called calls wrote quote quoted word dit disait appelé sagte nannte dijo llamó".split())
#: The share of toxic documents taken for a match that training did not show.
UNSEEN_WORTH = 0.75
#: Average documents that are added to those with a term when its worth is learned.
PRIOR_ROWS = 10
REMEMBERED = 400_000
_EDGES = ".,;:!?()[]{}'‘’…-_*~" + QUOTE_MARKS


def _words(token: str) -> list[str]:
    """The runs of letters in a token, in lower case: what the lexicon is learned from."""
    token = token.lower()
    return [token] if token.isalpha() else "".join(c if c.isalpha() else " " for c in token).split()


@dataclass
class ToxicityModel:
    """The lexicon and what each match is worth: the share of toxic documents among those that had it."""

    terms: list[str]
    worth: dict[tuple[str, int], float] = field(default_factory=dict)
    base: float = 0.0
    #: The share of toxic documents among all.
    prior: float = 0.5
    _checked: set[str] = field(default_factory=set)
    _hits: dict[str, list[tuple[str, int, str]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._lexicon = FuzzyLexicon(self.terms)

    def hits(self, texts: list[str]) -> Iterator[list[tuple[str, int, float, str]]]:
        """For each text, its matches: term, edits, a weight from their context, and the word."""
        tokens = [text.split() for text in texts]
        if len(self._checked) > REMEMBERED:
            self._checked = set()
        sets = [set(own) for own in tokens]
        new = set().union(*sets) - self._checked
        match = self._lexicon.match
        learned = bool(self.worth)
        for token in new:
            # Once the worth of terms is known, common words that happen to be near one are no matches.
            if found := [(*hit, word) for word in _words(token)
                         if (hit := match(word)) and (not learned or self._evidence(*hit) > 0)]:
                self._hits[token] = found
        self._checked |= new
        for own, distinct in zip(tokens, sets):
            there = distinct & self._hits.keys()
            yield [(term, edits, self.context(own, i) if learned else 1.0, word) for i, t in enumerate(own)
                   if t in there for term, edits, word in self._hits[t]] if there else []

    @staticmethod
    def context(tokens: list[str], at: int) -> float:
        """How far the word at ``at`` is the writer's own: less inside quotation marks or after a reporting word."""
        marks = [sum(map(token.count, QUOTE_MARKS)) % 2 for token in tokens[max(0, at - WINDOW):at]]
        word = tokens[at]
        opened = sum(marks) % 2 or word[0] in QUOTE_MARKS
        closes = word.rstrip(".,;:!?")[-1:] in tuple(QUOTE_MARKS) or any(
            sum(map(token.count, QUOTE_MARKS)) % 2 for token in tokens[at + 1:at + 1 + WINDOW])
        weight = QUOTED_WEIGHT if opened and closes else 1.0
        before = {token.lower().strip(_EDGES) for token in tokens[max(0, at - WINDOW):at]}
        return weight * (REPORTED_WEIGHT if before & REPORTING else 1.0)

    def scores(self, texts: list[str]) -> list[float]:
        """The chance that each text is toxic, given its different matched words.

        Quoted matches do not weaken the writer's own: the score is the largest
        that the matches of some weight or more give, times that weight.  A text
        without a match gets the share of toxic documents among those.
        """
        return [self._score(found) if found else self.base for found in self.hits(texts)]

    def _score(self, found: list[tuple[str, int, float, str]]) -> float:
        said: dict[str, tuple[float, float]] = {}
        for term, edits, weight, word in found:
            said[word] = max(said.get(word, (0.0, 0.0)), (weight, self._evidence(term, edits)))
        best, odds = self.base, _log_odds(self.prior)
        for weight, evidence in sorted(said.values(), reverse=True):
            odds += evidence
            best = max(best, weight / (1 + math.exp(-odds)))
        return best

    def _evidence(self, term: str, edits: int) -> float:
        """What a match adds to the log-odds; a misspelling not seen in training is worth no more than the term.

        Words near a term that is itself a weak sign add nothing: most of them are other words.
        """
        if edits and self.worth.get((term, 0), 1.0) < THRESHOLD:
            return 0.0
        worth = self.worth.get((term, edits))
        if worth is None:
            worth = min(UNSEEN_WORTH, self.worth.get((term, 0), UNSEEN_WORTH))
        return _log_odds(worth) - _log_odds(self.prior)


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def _learn_terms(rows: DataFrame) -> list[str]:
    """Every word and stem that tells toxic documents from others, but none whose words another one matches."""
    def forms(word: F.Column) -> F.Column:
        return F.array(word, *(F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEM_LETTERS))

    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)
    # A document counts once for a stem, however many of its words begin with it.
    good = (rows.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(words, forms)))).alias("word"))
            .where("word IS NOT NULL").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
            .where(f"toxic >= {MIN_SUPPORT} AND toxic >= {MIN_PRECISION} * (toxic + clean)"))
    return choose_terms({r.word: (r.toxic, r.clean) for r in good.collect()})


def choose_terms(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Of words and stems with their (toxic, clean) documents, those that match what no stronger one does.

    A chosen term removes the terms that extend a stem, and takes its own
    documents from the stems it begins with: these stay if their other words
    are reason enough.
    """
    left, chosen = dict(counts), []
    extensions: dict[str, list[str]] = defaultdict(list)
    for term in counts:
        for n in STEM_LETTERS:
            if (stem := term.rstrip("*")[:n] + "*") != term and stem in counts and len(stem) == n + 1:
                extensions[stem].append(term)
    # Of terms found in as many documents, the most specific one first; counts only fall, so a stale entry is put back.
    waiting = [(-toxic, term.endswith("*"), -len(term), term) for term, (toxic, _) in counts.items()]
    heapq.heapify(waiting)
    while waiting:
        before, is_stem, length, term = heapq.heappop(waiting)
        if term not in left:
            continue
        toxic, clean = left[term]
        if toxic < MIN_SUPPORT or toxic < MIN_PRECISION * (toxic + clean):
            del left[term]
        elif toxic < -before:
            heapq.heappush(waiting, (-toxic, is_stem, length, term))
        else:
            chosen.append(term)
            del left[term]
            for other in extensions[term]:
                left.pop(other, None)
            for n in STEM_LETTERS:
                stem = term.rstrip("*")[:n] + "*"
                if stem in left and len(term.rstrip("*")) > n:
                    left[stem] = left[stem][0] - toxic, left[stem][1] - clean
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) marks.

    About ``fit_rows`` labels are drawn by their id.  Equal texts count once,
    as toxic if any of them is marked so.
    Without labels the lexicon is empty and every score is 0.
    """
    marked = labels.where("toxic IS NOT NULL")
    share = fit_rows / max(marked.count(), 1)
    drawn = drawn_by_id(marked, share)
    # The drawn labels are bounded by fit_rows, so they fit on every executor.
    ids = F.broadcast(drawn.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")))
    rows = stored(docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id")).where("text IS NOT NULL")
                  .groupBy("text").agg(F.max("toxic").alias("toxic")))
    model = ToxicityModel(_learn_terms(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = iter(batch["toxic"].to_pylist())
            found = []
            for texts in in_chunks(t.as_py() for t in batch["text"]):
                for hits in model.hits(texts):
                    kinds = {(word, term, edits) for term, edits, _, word in hits}
                    # A misspelling is judged where no term is spelled right.
                    exact = {k for k in kinds if not k[2]}
                    mark = next(toxic)
                    found += [(*kind[1:], mark) for kind in exact or kinds or {("", "", 0)}]
            yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                (pa.string(), pa.int32(), pa.int32()))], names=["term", "edits", "toxic"])

    seen = (rows.select("text", "toxic").mapInArrow(run, "term string, edits int, toxic int")
            .groupBy("term", "edits").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect())
    share = rows.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    model.prior = ((share.toxic or 0) + 1) / (share.n + 2)
    # Few documents say little: the counts start from what an average document would give.
    model.worth = {(r.term, r.edits): (r.toxic + PRIOR_ROWS * model.prior) / (r.n + PRIOR_ROWS) for r in seen if r.term}
    model.base = next((r.toxic / r.n for r in seen if not r.term), 0.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with its rows and columns as they are, and the column ``name`` (0 to 1) added.

    A null text scores as an empty one: as a document without any match.
    Repeated rows score alike, and an empty table stays empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(at)
            scores = [s for texts in in_chunks(t.as_py() for t in text) for s in model.scores(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    at = docs.columns.index("text")
    at, names = docs.columns.index("text"), [*docs.columns, name]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns stay as they are."""
    name = "_toxicity" + "_" * max(map(len, docs.columns))
    return score_toxicity(docs, fit_toxicity(docs, labels), name).where(F.col(name) < threshold).drop(name)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out from learning."""
    docs = read_documents(spark, tables_dir)
    held_out = bucket_of(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
