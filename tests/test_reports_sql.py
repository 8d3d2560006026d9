"""Each report equals its expected-result SQL on the sf0.01 tables and on the odd rows
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from audiscope.plans import csv_ingest, reports, sql
from tests.conftest import data_root, duck, rows_of_spark, rows_of_sql, same_multiset

PLANS = {n: getattr(m, n) for m in (reports, csv_ingest) for n in sql.names() if hasattr(m, n)}
REPORTS = sorted(PLANS)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, con, name):
    got = rows_of_spark(PLANS[name](spark, sf001))
    want = rows_of_sql(con, sql.load(name))
    assert len(got) == len(want)
    assert same_multiset(got, want)


@pytest.fixture(scope="module")
def odd_dir():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale factors")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = rows_of_spark(PLANS[name](spark, odd_dir))
    want = rows_of_sql(duck(odd_dir), sql.load(name))
    assert len(got) == len(want)
    assert same_multiset(got, want)
