"""Cleaning and labelling on hand-built edge rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from audiscope.functions.rules import load_rule_set, load_rule_sets, minimal_phrases
from audiscope.functions.text import tokenize
from audiscope.operators import cleaning, labelling
from tests.fixtures import EDGE_COMMENTS, comments_df, rules_df


def test_clean_keeps_case_only_copies_and_null_creators(spark):
    cleaned = cleaning.clean_comments(comments_df(spark)).collect()
    assert len(cleaned) == 11
    texts = Counter((r.creator_name, r.userid, r.comment) for r in cleaned)
    assert texts[("A", 1, "my dog barks")] == 2
    assert texts[(None, 2, "i have cats")] == 1
    assert all(r.comment == r.comment.lower() for r in cleaned)


def test_row_key_tells_case_copies_apart(spark):
    cleaned = cleaning.clean_comments(comments_df(spark), with_row_key=True)
    assert cleaned.select("row_key").distinct().count() == cleaned.count()


def test_cohorts_of_edge_rows(spark):
    rules = load_rule_set(rules_df(spark))
    got = Counter(r.cohort for r in labelling.label_comments(cleaning.clean_comments(comments_df(spark)), rules)
                  .collect())
    want = Counter(c for *_x, c in EDGE_COMMENTS if c)
    assert got == want == Counter({"positive": 4, "negative": 3, "unknown": 4})


def test_rule_flags_on_raw_rows_are_null_for_null_text(spark):
    rules = load_rule_set(rules_df(spark))
    rows = labelling.flag_negative(labelling.flag_positive(comments_df(spark), rules), rules).collect()
    for row in rows:
        if row.comment is None:
            assert row.is_positive is None and row.is_negative is None
        else:
            assert not (row.is_positive and row.is_negative)


def test_minimal_phrases_keeps_the_test_exact():
    phrases = ["my dog", "my dogs", "i have a dog", "my", "have", "my cat"]
    assert minimal_phrases(phrases) == ("have", "my")
    assert minimal_phrases(["my dog", "my dogs", "my cat"]) == ("my cat", "my dog")
    texts = ["my dogs bark", "i have a dog", "nothing", "have you", "myself"]
    for t in texts:
        assert any(p in t for p in phrases) == any(p in t for p in minimal_phrases(phrases))


def test_rule_sets_from_table_drop_repeats(spark):
    sets = load_rule_sets(rules_df(spark))
    assert sorted(sets) == ["birds", "pets"]
    assert sets["pets"].owner.count("my cat") == 1
    assert sets["birds"].exclude == ("have", "my")


def test_tokens_are_ascii_word_runs(spark):
    df = spark.createDataFrame([("café vet vet",), ("don&#39;t",), ("!!!",), ("Hi 😀 мир_x a_b",), (None,)], "t string")
    got = [r.tok for r in df.select(tokenize(F.col("t")).alias("tok")).collect()]
    assert got == [["caf", "vet", "vet"], ["don", "39", "t"], [], ["hi", "_x", "a_b"], None]


def test_row_counts_and_profile(spark):
    raw = comments_df(spark)
    counts = cleaning.row_counts(raw).first()
    assert (counts.n_raw, counts.n_non_null, counts.n_clean) == (14, 12, 11)
    profile = {r.column_name: r for r in cleaning.column_profile(raw).collect()}
    assert profile["userid"].n_null == 1 and profile["comment"].n_null == 1
    assert profile["posted_at"].data_type == "timestamp" and profile["userid"].data_type == "bigint"


def test_duplicate_report_counts(spark):
    rep = cleaning.duplicate_report(comments_df(spark)).first()
    # Every made-up row has its own timestamps, so there are no five-column repeats.
    assert (rep.n_rows, rep.n_exact_extra, rep.n_triple_extra, rep.n_case_extra) == (12, 0, 1, 1)
