"""CSV export parsing against Python's csv module, and validation reasons."""

from __future__ import annotations

import csv
import io

from audiscope.sources import csv_export
from audiscope.sources.tables import CSV_LINE_SCHEMA

# Made-up export files, with quotes, embedded line feeds, carriage returns,
# a repeated header, blank lines and bad records.
FILES = {
    "a.csv": [
        "creator_name,userid,comment",
        'Kivo TV,101,"she said ""hi"", twice"',
        'Kivo TV,102,"first line',
        'second line"',
        "Pelri Vlogs,,plain text",
        "creator_name,userid,comment",
        "",
        "Sile Rescue,12.0,bad id",
        "Sile Rescue,n/a,bad id",
        "Sile Rescue,103,too,many",
        "Cut Short",
        'Kepa Paws,104,""',
        "Kepa Paws,-105,",
        "Kepa Paws,99999999999999999999,too big",
        "",
    ],
    "b.csv": [line + "\r" for line in ["creator_name,userid,comment", "X,1,crlf row", 'Y,2,"quoted, comma"']],
}

# Made-up, deliberately malformed lines: quotes inside plain fields, text after
# a closing quote, two carriage returns, and a quoted field that never closes.
MALFORMED = {
    "c.csv": ["creator_name,userid,comment", 'E,5,5" tall', 'F,6,next "record" here', '"cut"tail,7,"a"b"c",', ",,",
              'G,8,"spans', '', '"" two, lines', 'and ends" x', '"",""', ',"', 'x,",",y"', "", 'H,9,"open, to the end', "of file,"],
    "d.csv": ["creator_name,userid,comment"] + [line for i in range(60) for line in (f'A,{i},"open', f'mid, {i} "" "', f'5" B,{i},x"y')],
}


def _lines(spark, files=FILES):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    # Every line twice: the stored table may hold copies of a line.
    return spark.createDataFrame(rows + rows, CSV_LINE_SCHEMA)


def _python_records(files=FILES):
    out = {}
    for name, lines in files.items():
        text = "\n".join(line[:-1] if line.endswith("\r") else line for line in lines)
        recs = [r for r in csv.reader(io.StringIO(text)) if r]
        for i, rec in enumerate(recs[1:], 1):
            out[(name, i)] = tuple(rec)
    return out


def test_records_match_python_csv(spark):
    got = {(r.file_name, r.record_no): tuple("" if f is None else f for f in r.fields)
           for r in csv_export.scan(_lines(spark)).collect()}
    assert got == _python_records()


def test_malformed_records_match_python_csv(spark):
    got = {(r.file_name, r.record_no): tuple("" if f is None else f for f in r.fields)
           for r in csv_export.scan(_lines(spark, MALFORMED)).collect()}
    assert got == _python_records(MALFORMED)


def test_line_ends_and_odd_user_ids(spark):
    # Made-up lines: one of two carriage returns is dropped; an id that ends in a line feed is no number.
    files = {"e.csv": ["creator_name,userid,comment", "A,1,two\r\r", 'B,"2', '",x']}
    checked = {r.record_no: r for r in csv_export.validated(_lines(spark, files)).collect()}
    assert checked[1].fields[2] == "two\r"
    assert (checked[2].fields[1], checked[2].reason) == ("2\n", "bad_userid")


def test_empty_unquoted_is_null_and_quoted_empty_is_empty(spark):
    got = {(r.file_name, r.record_no): r.fields for r in csv_export.scan(_lines(spark)).collect()}
    assert got[("a.csv", 3)] == ["Pelri Vlogs", None, "plain text"]
    assert got[("a.csv", 9)] == ["Kepa Paws", "104", ""]
    assert got[("a.csv", 2)][2] == "first line\nsecond line"
    assert got[("a.csv", 1)][2] == 'she said "hi", twice'


def test_reasons_and_typed_rows(spark):
    checked = csv_export.validated(_lines(spark))
    reasons = {(r.file_name, r.record_no): r.reason for r in checked.collect()}
    assert reasons[("a.csv", 4)] == "header_repeat"
    assert reasons[("a.csv", 5)] == reasons[("a.csv", 6)] == "bad_userid"
    assert reasons[("a.csv", 7)] == reasons[("a.csv", 8)] == "bad_field_count"
    assert reasons[("a.csv", 11)] == "bad_userid"
    good = {(r.file_name, r.record_no): (r.creator_name, r.userid, r.comment)
            for r in csv_export.good_records(checked).collect()}
    assert good[("a.csv", 3)] == ("Pelri Vlogs", None, "plain text")
    assert good[("a.csv", 10)] == ("Kepa Paws", -105, None)
    assert good[("b.csv", 2)] == ("Y", 2, "quoted, comma")
    report = {r.file_name: r for r in csv_export.quarantine_report(_lines(spark), checked).collect()}
    a = report["a.csv"]
    assert a.n_lines == 15 and a.n_records == 11
    assert a.n_good + a.n_header_repeat + a.n_bad_fields + a.n_bad_userid == a.n_records
    assert (a.n_header_repeat, a.n_bad_fields, a.n_bad_userid) == (1, 2, 3)


def test_schema_inference(spark):
    files = {"c.csv": ["name,n,x,flag", "a,1,1.5,true", "b,-2,3,FALSE", "c,,x,true"]}
    got = {r.column_index: (r.column_name, r.inferred_type) for r in csv_export.infer_schema(
        spark.createDataFrame([(f, i + 1, l) for f, ls in files.items() for i, l in enumerate(ls)],
                              CSV_LINE_SCHEMA)).collect()}
    # Records with four fields are not used, so every column falls back to string.
    assert got[1] == ("name", "string") and got[4] == ("flag", "string")
    files = {"d.csv": ["name,n,x", "a,1,1.5", "b,-2,3", "c,,true", "d,3000000000,2e3"]}
    got = {r.column_index: (r.column_name, r.inferred_type) for r in csv_export.infer_schema(
        spark.createDataFrame([(f, i + 1, l) for f, ls in files.items() for i, l in enumerate(ls)],
                              CSV_LINE_SCHEMA)).collect()}
    assert got == {1: ("name", "string"), 2: ("n", "bigint"), 3: ("x", "string")}
