"""Comment CSV files survive a gzip round trip, newlines, quotes and edge spaces included."""

from __future__ import annotations

import tempfile

from audiscope.sources.csv_files import read_comment_csv, write_comment_csv
from audiscope.sources.tables import read_comments
from tests.conftest import rows_of_spark, same_multiset


def test_gzip_round_trip(spark, sf001):
    rows = read_comments(spark, sf001).select("creator_name", "userid", "comment")
    path = tempfile.mkdtemp(prefix="audiscope-csv-") + "/export"
    write_comment_csv(rows, path)
    back = read_comment_csv(spark, path)
    assert same_multiset(rows_of_spark(back), rows_of_spark(rows))


def test_inferred_schema(spark):
    # Made-up rows with an embedded newline and quotes.
    df = spark.createDataFrame([("A", 1, 'say "hi"\nthere'), (None, 2, " x ")], "creator_name string, userid long, comment string")
    path = tempfile.mkdtemp(prefix="audiscope-csv-") + "/export"
    write_comment_csv(df, path)
    back = read_comment_csv(spark, path, schema=None)
    assert dict(back.dtypes)["userid"] in ("int", "bigint")
    assert sorted(r.comment for r in back.collect()) == sorted([' x ', 'say "hi"\nthere'])
