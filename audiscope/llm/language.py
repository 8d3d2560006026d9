"""Language of whole texts, word by word with backoff to character n-grams.

A word that was seen in training is scored by how frequent it is in each
language.  An unseen word is scored by its runs of four letters, and where
such a run is unknown too, by ever shorter ones.  The language with the
highest total over all words wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiscope.llm.common import bucket_of, drawn_by_id, in_chunks, read_documents, stored

#: Labelled documents that the word and n-gram frequencies are learned from, about; each language has an equal part.
FIT_ROWS = 6_000
LONGEST_GRAM = 4
UNKNOWN = "und"
#: Words whose scores a task remembers at one time.
REMEMBERED = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")


def _has_letter(word: str) -> bool:
    return any(map(str.isalpha, word))


@dataclass
class LogFrequencies:
    """Log frequencies of words or n-grams: the row of each in a table with one column per language."""

    row: dict[str, int]
    table: np.ndarray


@dataclass
class LanguageModel:
    """What is known of each language's words and n-grams."""

    languages: list[str]
    words: LogFrequencies
    grams: LogFrequencies
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))

    def word_score(self, word: str) -> np.ndarray:
        """The log frequency of ``word`` in each language, from its n-grams if it was never seen."""
        if (seen := self.words.row.get(word)) is not None:
            return self.words.table[seen]
        padded = f"_{word}_"
        found = []
        for start in range(len(padded)):
            for size in range(min(LONGEST_GRAM, len(padded) - start), 0, -1):
                if (gram := self.grams.row.get(padded[start:start + size])) is not None:
                    found.append(gram)
                    break
        return self.grams.table[found].sum(axis=0) / max(len(found), 1)

    def learn(self, tokens: list[str]) -> None:
        """Remember the summed score of each token's words, and how many words it has."""
        rows = np.zeros((len(tokens), len(self.languages) + 1))
        for row, token in zip(rows, tokens):
            # Signs such as one half or a circled number match the pattern, too, but are no letters.
            for word in filter(_has_letter, _LETTERS.findall(token.lower())):
                row[:-1] += self.word_score(word)
                row[-1] += 1
        self.known.update(zip(tokens, range(len(self.known), len(self.known) + len(tokens))))
        self.scores = np.concatenate([self.scores, rows]) if self.scores.size else rows

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and the share of belief it has."""
        tokens = [text.split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        self.learn(list(set().union(*tokens) - self.known.keys()))
        names, beliefs = [], []
        for own in tokens:
            rows = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
            *total, n = self.scores[rows].sum(axis=0) if len(own) else (0.0,)
            if not n or not self.languages:
                names.append(UNKNOWN)
                beliefs.append(0.0)
                continue
            best = int(np.argmax(total))
            # Neighbouring words are no independent evidence, hence the root.
            beliefs.append(float(1 / np.exp((np.array(total) - total[best]) / np.sqrt(n)).sum()))
            names.append(self.languages[best])
        return names, beliefs


def _log_frequencies(counts: DataFrame, unit: str, languages: list[str]) -> LogFrequencies:
    """The log frequency of every unit of ``counts`` (unit, lang, n) in each language; the sample bounds their number."""
    place = {name: i for i, name in enumerate(languages)}
    found = counts.select(unit, "lang", "n").toArrow().to_pydict()
    row = {name: i for i, name in enumerate(dict.fromkeys(found[unit]))}
    table = np.full((len(row), len(languages)), 0.5)
    for name, lang, n in zip(found[unit], found["lang"], found["n"]):
        table[row[name], place[lang]] += n
    size = (table - 0.5).sum(axis=0) + len(row) + 1
    return LogFrequencies(row, np.log(table / size))


def fit_languages(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), of which about ``fit_rows`` rows are drawn by their id.

    Each language gives an equal part of them, or all it has.  Rows without
    text or lang teach nothing.  Without any such row the model knows no
    language.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count()
    part = fit_rows / F.count(F.lit(1)).over(Window.partitionBy())
    # One row per language.
    shares = F.broadcast(sizes.select(F.col("lang").alias("_lang"), (part / F.col("count")).alias("_share")))
    drawn = drawn_by_id(known.join(shares, F.col("lang") == F.col("_lang")), F.col("_share"))
    words = stored(drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
                   .where("word <> ''").groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")))
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    padded = F.concat(F.lit("_"), "word", F.lit("_"))
    grams = words.select("lang", "n", padded.alias("_word")).select("lang", "n", F.explode(F.expr(
        f"flatten(transform(sequence(1, {LONGEST_GRAM}), s -> "
        "if(length(_word) < s, array(), transform(sequence(1, length(_word) - s + 1), i -> substring(_word, i, s)))))"
    )).alias("gram")).groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    return LanguageModel(languages, _log_frequencies(words, "word", languages),
                         _log_frequencies(grams, "gram", languages))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text, ...).

    A text that is null or has no letter gets the language ``und`` and score 0.
    Each row is judged on its own, so repeated rows, other columns and an empty
    table need no care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for texts in in_chunks(t.as_py() for t in batch["text"]):
                own, beliefs = model.predict(texts)
                names += own
                scores += beliefs
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out from learning."""
    docs = read_documents(spark, tables_dir)
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
