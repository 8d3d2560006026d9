"""Months in which a term came into or went out of use."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The least strength of a change.
STRENGTH = 10.0


def change_strengths(holding: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How strongly the use of a term differs before and from each month but the first: a likelihood-ratio statistic.

    ``holding`` counts the rows with the term in each month, ``rows`` all rows.
    """
    before = np.stack([np.cumsum(holding)[:-1], np.cumsum(rows - holding)[:-1]])
    totals = np.array([[holding.sum()], [(rows - holding).sum()]])
    strength = np.zeros(len(rows) - 1)
    for part in (before, totals - before):
        expected = totals * part.sum(axis=0) / rows.sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            strength += np.where(part > 0, part * np.log(part / expected), 0).sum(axis=0)
    return 2 * strength


def changes(holding: np.ndarray, rows: np.ndarray, least: float = STRENGTH, first: int = 0) -> Iterator[tuple[int, float, float, float]]:
    """(month, share before, share after, strength) of every change, the parts on both sides of one searched likewise."""
    if len(rows) < 2:
        return
    strengths = change_strengths(holding, rows)
    at = int(np.argmax(strengths)) + 1
    if strengths[at - 1] < least:
        return
    yield from changes(holding[:at], rows[:at], least, first)
    yield (first + at, float(holding[:at].sum() / rows[:at].sum()), float(holding[at:].sum() / rows[at:].sum()),
           float(strengths[at - 1]))
    yield from changes(holding[at:], rows[at:], least, first + at)


def term_changes(rows: DataFrame, least: float = STRENGTH) -> DataFrame:
    """term, month, share_before, share_after and strength of every change in ``rows`` (month, terms).

    A row counts once for each different term it holds, and only months with
    rows count.  The number of rows per month is gathered on the driver, and a
    term's counts, one per month, meet in one row.
    """
    months: dict[date, int] = dict(rows.groupBy("month").count().orderBy("month").collect())
    place = {month: i for i, month in enumerate(months)}
    totals = np.array(list(months.values()), float)
    used = (rows.select("month", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term", "month").count()
            .groupBy("term").agg(F.collect_list("month").alias("months"), F.collect_list("count").alias("counts")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = list(months)
        for batch in batches:
            found = []
            for term, own, counts in zip(*(batch[c].to_pylist() for c in ("term", "months", "counts"))):
                holding = np.zeros(len(totals))
                holding[[place[m] for m in own]] = counts
                found += [(term, listed[at], *rest) for at, *rest in changes(holding, totals, least)]
            columns = list(zip(*found)) or [()] * 5
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(
                columns, (pa.string(), pa.date32(), pa.float64(), pa.float64(), pa.float64()))],
                names=["term", "month", "share_before", "share_after", "strength"])

    return used.mapInArrow(search, "term string, month date, share_before double, share_after double, strength double")
