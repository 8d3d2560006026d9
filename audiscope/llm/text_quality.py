"""Document quality by a learned decision list.

Each text is measured once: its words, symbols, repeated lines and repeated
word windows.  From the measures of labelled documents, sequential covering
learns rules that find poor texts: it grows a conjunction of thresholds
while that gains information, prunes it on rows kept aside, removes what the
rule covers and goes on with the rest.  The result is an ordered list of
readable conditions, applied as one conditional Spark expression.  Spark
does all counting; the driver sees a few hundred counts for each condition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.llm.common import bucket_of, read_documents, stored
from audiscope.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A rule must be right this often on the rows kept aside, so that good texts stay.
MIN_PRECISION = 0.9
#: Thresholds offered for each measure: these quantiles of the poor and of the good texts.
QUANTILES = tuple(i / 20 for i in range(21))

#: Measures that rules may test, each a share that does not depend on the text's length.
MEASURES = {
    "symbol_share": "n_symbols / word_chars",
    "exclamation_share": "n_exclamations / word_chars",
    "capital_share": "n_capitals / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "mean_word_chars": "word_chars / n_words",
}


@dataclass(frozen=True)
class Condition:
    """``measure`` is at least ``threshold``, or below it."""

    measure: str
    at_least: bool
    threshold: float
    rank: int

    def column(self) -> Column:
        value = F.coalesce(F.col(self.measure), F.lit(0.0))
        return value >= self.threshold if self.at_least else value < self.threshold

    def on_bins(self) -> Column:
        bin_of = F.col(self.measure)
        return bin_of > self.rank if self.at_least else bin_of <= self.rank


Rule = tuple[Condition, ...]


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs twice or more in the array ``words``."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their places, in order, show what they cover.
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = F.transform(F.array(ranked), lambda r: F.filter(r, lambda w, k: (
            w["h"].eqNullSafe(F.get(r, k - 1)["h"]) | w["h"].eqNullSafe(F.get(r, k + 1)["h"]))))[0]
        places = F.array_sort(F.transform(again, lambda w: w["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).cast("bigint").alias("n")), lambda a: a["n"])

    return F.coalesce(F.transform(F.array(windows), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)))[0], F.lit(0).cast("bigint"))


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that :data:`MEASURES` are made of, for every row of ``docs``.

    A null text has no words.  Words are runs of characters other than ASCII
    white space.
    """
    def without(characters: str) -> Column:
        return F.char_length("_text") - F.char_length(F.translate("_text", characters, ""))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    parts = texts.select(
        "*", F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length("_text") - without(BLANKS),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_lines": F.size("_lines"),
        "n_distinct_words": F.size(F.array_distinct("_words")),
        "n_exclamations": without("!"),
        "n_capitals": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    }
    return parts.select("doc_id", *(value.cast("bigint").alias(name) for name, value in counts.items()))


def with_measures(counts: DataFrame) -> DataFrame:
    """Add the :data:`MEASURES`; a share of nothing is 0."""
    return counts.select("*", *(
        F.expr(f"coalesce(try_divide({text.split(' / ')[0]}, {text.split(' / ')[1]}), 0d)").alias(name)
        for name, text in MEASURES.items()))


def _bin(measure: str, thresholds: Sequence[float]) -> Column:
    """How many of the sorted ``thresholds`` the measure reaches."""
    if not thresholds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= F.col(measure)))


def learn_rules(measured: DataFrame, is_poor: Column, min_precision: float = MIN_PRECISION) -> list[Rule]:
    """An ordered list of rules that find the rows of ``measured`` for which ``is_poor`` holds.

    Two thirds of the rows grow the rules and one third prunes them.  Learning ends
    when the next rule would be wrong too often.  Without poor rows there
    are no rules.
    """
    cuts = measured.groupBy(is_poor.alias("_poor")).agg(*(
        F.percentile_approx(m, list(QUANTILES), 10_000).alias(m) for m in MEASURES)).collect()
    thresholds = {m: sorted({float(v) for row in cuts for v in row[m] or []}) for m in MEASURES}
    bins = [_bin(m, cuts).alias(m) for m, cuts in thresholds.items()]
    rows = stored(measured.select(*bins, is_poor.alias("_poor"), (bucket_of(F.col("doc_id"), 3) > 0).alias("_grow"))
                  .groupBy(*MEASURES, "_poor", "_grow").agg(F.count(F.lit(1)).alias("_n")))
    rules: list[Rule] = []
    while rule := _grow(rows.where("_grow"), thresholds):
        rule, precision = _prune(rows.where("NOT _grow"), rule)
        if precision < min_precision:
            break
        rules.append(rule)
        rows = rows.where(~_all([c.on_bins() for c in rule]))
    return rules


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Add the condition with the largest information gain until no good row is left or none gains."""
    rule: Rule = ()
    while True:
        pairs = ", ".join(f"'{m}', {m}" for m in MEASURES)
        counts = (rows.where(_all([c.on_bins() for c in rule]))
                  .select("_poor", "_n", F.expr(f"stack({len(MEASURES)}, {pairs}) AS (measure, bin)"))
                  .groupBy("measure", "bin").agg(F.sum(F.when(F.col("_poor"), F.col("_n")).otherwise(0)).alias("poor"),
                                                 F.sum("_n").alias("n")).collect())
        poor, total = (sum(r[k] for r in counts) / len(MEASURES) for k in ("poor", "n"))
        if not poor or poor == total:
            return rule
        best = (0.0, None)
        for m, cuts in thresholds.items():
            own = [r for r in counts if r.measure == m]
            for rank, threshold in enumerate(cuts):
                for at_least in (True, False):
                    inside = [r for r in own if (r.bin > rank) == at_least]
                    p, n = sum(r.poor for r in inside), sum(r.n for r in inside)
                    if p and n < total:
                        gain = p * (log2(p / n) - log2(poor / total))
                        best = max(best, (gain, Condition(m, at_least, threshold, rank)), key=lambda x: x[0])
        if best[1] is None:
            return rule
        rule = (*rule, best[1])


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """Drop the rule's last conditions while that keeps more poor than good rows inside; also its precision."""
    inside = [_all([c.on_bins() for c in rule[:k]]) for k in range(1, len(rule) + 1)]
    found = rows.agg(*(F.coalesce(F.sum(F.when(test & kind, F.col("_n"))), F.lit(0)) for test in inside
                       for kind in (F.col("_poor"), ~F.col("_poor")))).first()
    worth = [((p - n) / (p + n) if p + n else -1.0, p, -k) for k, (p, n) in enumerate(zip(found[::2], found[1::2]))]
    value, _, k = max(worth)
    return rule[:1 - k], (value + 1) / 2


def quality_verdict(rules: Sequence[Rule]) -> Column:
    """The number of the first rule that a row of measures meets, null if it meets none."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        verdict = F.when(_all([c.column() for c in rule]), F.lit(i)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures and the verdict of every row of ``docs`` (doc_id, text, ...).

    ``labels`` (doc_id, quality) marks poor texts with 0; null marks and
    unknown ids teach nothing.  ``base_failed`` holds for texts with few
    words or with more than half of their words in repeated windows; ``rule`` is the
    learned rule that rejects the text, or null.
    """
    measured = stored(with_measures(measure_texts(docs)))
    marked = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("_id"), "quality")
    known = measured.join(marked, F.col("doc_id") == F.col("_id"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rules = learn_rules(known.where(~base), F.col("quality") == 0)
    return (measured.withColumn("base_failed", base).withColumn("rule", quality_verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it is good enough to keep."""
    judged = judge_documents(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
