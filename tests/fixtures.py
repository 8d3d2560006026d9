"""Small hand-built inputs.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from audiscope.sources.tables import COMMENT_SCHEMA, RULE_SCHEMA

T0 = datetime(2020, 3, 1, 12, 0, tzinfo=timezone.utc)

# Phrase rules in the shape of the rules table, with a repeat and implied phrases.
PET_RULES = [
    ("pets", "owner", "my dog"), ("pets", "owner", "i have a dog"), ("pets", "owner", "my cat"),
    ("pets", "owner", "i have a cat"), ("pets", "owner", "my dogs"), ("pets", "owner", "my cats"),
    ("pets", "owner", "my cat"), ("pets", "owner", "i have dogs"), ("pets", "owner", "i have cats"),
    ("pets", "owner", "my puppy"), ("pets", "owner", "my kitten"), ("pets", "owner", "i have a puppy"),
    ("pets", "owner", "i have puppies"), ("pets", "exclude", "my"), ("pets", "exclude", "have"),
    ("pets", "exclude", "my dog"), ("pets", "exclude", "my cat"),
    ("birds", "owner", "my parrot"), ("birds", "exclude", "my"), ("birds", "exclude", "have"),
]

# Fourteen made-up comments that clean to eleven: 4 positive, 3 negative, 4 unknown.
EDGE_COMMENTS = [
    ("A", 1, "My Dog barks", "positive"),
    ("A", 1, "My Dog barks", None),            # exact repeat, dropped
    ("A", 1, "my dog barks", "positive"),      # differs only in case, kept
    ("B", 1, "nice clip", "negative"),
    (None, 2, "i have cats", "positive"),      # null creator stays
    ("A", None, "my cat", None),               # no user, dropped
    ("A", 3, None, None),                      # no text, dropped
    ("B", 4, "not my category", "positive"),   # substring match
    ("B", 5, "my puppies", "unknown"),
    ("B", 5, "i have a kitten", "unknown"),
    ("B", 6, "yummy", "unknown"),              # holds the marker "my"
    ("C", 7, "I don't have a dog", "unknown"),
    ("C", 8, "café vet vet", "negative"),
    ("C", 9, "!!!", "negative"),               # no tokens
]


def comments_df(spark, rows=EDGE_COMMENTS):
    data = [(c, u, t, T0 + timedelta(minutes=i), T0 + timedelta(minutes=i, seconds=30))
            for i, (c, u, t, *_rest) in enumerate(rows)]
    return spark.createDataFrame(data, COMMENT_SCHEMA)


def rules_df(spark, rows=PET_RULES):
    return spark.createDataFrame(rows, RULE_SCHEMA)


def write_tables(spark, folder, comments=None, rules=None):
    """Write made-up tables in the folder layout the plans read."""
    (comments if comments is not None else comments_df(spark)).write.mode("overwrite").parquet(
        f"{folder}/video_comments.parquet")
    (rules if rules is not None else rules_df(spark)).write.mode("overwrite").parquet(
        f"{folder}/audience_rules.parquet")
    return folder
