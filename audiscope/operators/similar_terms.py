"""Terms that are used alike, by the angle between their word vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers of a block of similarities that a task holds at one time.
BLOCK = 8_000_000


def similar_terms(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms most like each term of ``vectors`` (term, vector): term, rank, similar_term, similarity.

    Similarity is the cosine, 0 for a vector of zeros; ties go by the term.
    Word vectors fit on one machine, because the model that learns them holds
    them there.  So every task gets all of them and compares its share of the
    terms with all others, a block of rows at a time: the result is exact.
    """
    table = vectors.orderBy("term").toArrow()
    names = table["term"].to_pylist()
    matrix = np.array(table["vector"].to_pylist(), float).reshape(len(names), -1)
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix = np.divide(matrix, lengths, out=np.zeros_like(matrix), where=lengths > 0)
    k = min(k, len(names) - 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(batch["id"])
            for at in range(0, len(own), step := max(1, BLOCK // len(names))):
                rows = own[at:at + step]
                alike = matrix[rows] @ matrix.T
                alike[np.arange(len(rows)), rows] = -np.inf
                near = np.sort(np.argpartition(-alike, k - 1, axis=1)[:, :k], axis=1)
                found = np.take_along_axis(alike, near, axis=1).clip(-1, 1)
                # The terms are sorted, so a stable sort leaves ties in their order.
                order = np.argsort(-found, axis=1, kind="stable")
                near, found = (np.take_along_axis(x, order, axis=1).ravel() for x in (near, found))
                yield pa.record_batch([
                    pa.array([names[i] for i in np.repeat(rows, k)], pa.string()),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array([names[i] for i in near], pa.string()), pa.array(found)],
                    names=["term", "rank", "similar_term", "similarity"])

    schema = "term string, rank int, similar_term string, similarity double"
    spark = vectors.sparkSession
    return spark.range(len(names)).mapInArrow(compare, schema) if k > 0 else spark.createDataFrame([], schema)
