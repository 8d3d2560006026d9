"""Phrase rules that label comments.

A rule set has owner phrases and exclude phrases.  A comment is *positive*
when its lower-cased text contains an owner phrase as a plain substring, and
*negative* when it contains neither an owner phrase nor an exclude phrase.
The rest is *unknown*.  Matching is literal: no wildcards, no word
boundaries, so "not my category" contains "my cat".
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiscope.config import DEFAULT_RULE_SET

OWNER = "owner"
EXCLUDE = "exclude"

POSITIVE = "positive"
NEGATIVE = "negative"
UNKNOWN = "unknown"
COHORTS = (POSITIVE, NEGATIVE, UNKNOWN)


@dataclass(frozen=True)
class RuleSet:
    name: str
    owner: tuple[str, ...]
    exclude: tuple[str, ...]

    def positive(self, text: Column) -> Column:
        """True when ``text`` holds an owner phrase; null for null text."""
        owner = minimal_phrases(self.owner)
        return once(text, lambda t: contains_any(t, owner))

    def negative(self, text: Column) -> Column:
        """True when ``text`` holds no owner and no exclude phrase."""
        markers = minimal_phrases(self.owner + self.exclude)
        return once(text, lambda t: ~contains_any(t, markers))

    def cohort(self, text: Column) -> Column:
        """'positive', 'negative' or 'unknown' (null for null text)."""
        owner = minimal_phrases(self.owner)
        markers = minimal_phrases(self.owner + self.exclude)
        return once(text, lambda t: F.when(t.isNull(), F.lit(None).cast("string"))
                    .when(contains_any(t, owner), F.lit(POSITIVE))
                    .when(~contains_any(t, markers), F.lit(NEGATIVE))
                    .otherwise(F.lit(UNKNOWN)))

    def without_own_words(self, tokens: Column) -> Column:
        """The tokens that tell nothing of this rule set.

        A token goes if it is a word of any phrase, or if an exclude phrase
        lies inside it, as "my" does in "yummy".
        """
        words = sorted({w for phrase in self.owner + self.exclude for w in re.findall(r"\w+", phrase, re.ASCII)})
        markers = minimal_phrases(self.exclude)
        return F.filter(tokens, lambda t: ~(t.isin(words) | contains_any(t, markers)))


def once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    Spark does not share a repeated subexpression inside a filter, so a test
    of many phrases against ``lower(comment)`` would lower-case the text once
    per phrase after the optimizer pushes the test below an aggregation.
    Binding the value as the lambda argument of a one-element array computes
    it once for all phrases.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def minimal_phrases(phrases: Iterable[str]) -> tuple[str, ...]:
    """The phrases that contain no other listed phrase.

    A text contains some phrase of the list exactly when it contains some
    phrase of this subset (a text holding "my cats" holds "my cat"), so the
    subset gives the same test with fewer substring searches.
    """
    distinct = sorted(set(phrases), key=lambda p: (len(p), p))
    kept: list[str] = []
    for phrase in distinct:
        if not any(k in phrase for k in kept):
            kept.append(phrase)
    return tuple(sorted(kept))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """OR of literal substring tests; false for an empty list, null for null text."""
    terms = [text.contains(F.lit(p)) for p in dict.fromkeys(phrases)]
    if not terms:
        return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    # Joined in pairs, so that the expression stays shallow for long lists.
    while len(terms) > 1:
        terms = [reduce(or_, terms[i:i + 2]) for i in range(0, len(terms), 2)]
    return terms[0]


def load_rule_sets(rules: DataFrame) -> dict[str, RuleSet]:
    """Read a rules table (rule_set, kind, phrase) into rule sets.

    Repeated phrases count once.  The table is configuration and is
    read whole on the driver.
    """
    listed = rules.select("rule_set", "kind", "phrase").where(
        F.col("rule_set").isNotNull() & F.col("kind").isNotNull() & F.col("phrase").isNotNull())
    rows = listed.distinct().collect()
    sets: dict[str, dict[str, list[str]]] = {}
    for row in rows:
        sets.setdefault(row["rule_set"], {OWNER: [], EXCLUDE: []}).setdefault(row["kind"], []).append(row["phrase"])
    return {
        name: RuleSet(name, tuple(sorted(set(kinds.get(OWNER, [])))), tuple(sorted(set(kinds.get(EXCLUDE, [])))))
        for name, kinds in sorted(sets.items())
    }


def load_rule_set(rules: DataFrame, name: str = DEFAULT_RULE_SET) -> RuleSet:
    """One rule set of a rules table; an unknown name gives an empty set."""
    sets = load_rule_sets(rules.where(F.col("rule_set") == name))
    return sets.get(name, RuleSet(name, (), ()))


def cohort(is_positive: Column, is_negative: Column) -> Column:
    """'positive', 'negative' or 'unknown' from the two rule flags."""
    return (F.when(is_positive, F.lit(POSITIVE))
            .when(is_negative, F.lit(NEGATIVE))
            .otherwise(F.lit(UNKNOWN)))
