"""Token ids of a corpus as binary files.

Documents are put in id order and encoded.  Each row of a token file is a
segment: whole documents with their token counts, and their ids as
range-coded blocks that can each be read alone and carry a checksum.
Files are Parquet, so any Spark job on any store can read part of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiscope.llm.common import in_chunks, read_documents
from audiscope.llm.range_coder import decode, encode
from audiscope.llm.vocabulary import tokenizer_file
from audiscope.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: A segment ends with the document that takes it past this many ids.
SEGMENT_IDS = 2_000_000
#: Words whose ids a Python worker remembers at one time, and new words that the library encodes in one call.
REMEMBERED = 150_000
NEW_WORDS = 5_000
#: Characters of text that are encoded at one time.
ENCODED_CHARS = 400_000

_SEGMENT = "part int, start_in_part bigint, n_ids bigint, vocabulary int, doc_ids array<{id}>, n_tokens array<bigint>, blocks array<binary>"


class WordEncoder:
    """Encodes texts word by word with the tokenizers library and remembers each word's ids.

    It takes tokenizers that drop white space and never join symbols across
    it, for which this gives the same ids as encoding the whole text.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if [i for i in self.tokenizer.encode("a b", add_special_tokens=False).ids] != [
                i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer must treat words alone as it does in a text")
        self.n_ids = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*words) - self.known.keys()
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new = list(new - again)
        for at in range(0, len(new), NEW_WORDS):
            group = new[at:at + NEW_WORDS]
            found = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(group, found))
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]


_encoders: dict[str, WordEncoder] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs`` (doc_id, text, ...) and write its ids below ``path``.

    Rows are written in ascending doc_id order (equal ids by text) and each
    ends with ``end_id``.  A null text is empty.  An empty table writes no
    segments.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        n_ids = max(encoder.n_ids, end_id + 1)
        end = np.array([end_id], "<u4").tobytes()
        part, start, held, names = 0, 0, [], []

        def segment() -> pa.RecordBatch:
            nonlocal start, held, names
            sizes = [len(ids) // 4 for ids in held]
            row = {"part": part, "start_in_part": start, "n_ids": sum(sizes), "vocabulary": n_ids, "doc_ids": names,
                   "n_tokens": sizes, "blocks": encode(np.frombuffer(b"".join(held), "<u4"), n_ids)}
            start, held, names = start + sum(sizes), [], []
            return pa.RecordBatch.from_pylist([row], schema=schema)

        size = 0
        for batch in batches:
            schema = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                                ("vocabulary", pa.int32()), ("doc_ids", pa.list_(batch["doc_id"].type)),
                                ("n_tokens", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])
            ids = iter(batch["doc_id"].to_pylist())
            part = batch["part"][0].as_py() if len(batch) else part
            for texts in in_chunks((value.as_py() for value in batch["text"]), ENCODED_CHARS):
                for encoded in encoder.encode_batch(texts):
                    held.append(encoded + end)
                    names.append(next(ids))
                    size += len(held[-1]) // 4
                    if size >= SEGMENT_IDS:
                        yield segment()
                        size = 0
        if held:
            yield segment()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(segments, _SEGMENT.format(id=kind)).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids before the document in the corpus), n_tokens and ids of every written document.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("_size"))
    # One number for each written partition is gathered and broadcast.
    offsets = parts.select("part", (F.sum("_size").over(Window.orderBy("part")) - F.col("_size")).alias("_before"))
    placed = rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("_before") + F.col("start_in_part"))
    kind = rows.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                ids = decode(row["blocks"][0].as_py(), row["n_ids"][0].as_py(), row["vocabulary"][0].as_py()).astype("<u4")
                sizes = row["n_tokens"].flatten().to_numpy()
                ends = np.cumsum(sizes)
                data = ids.tobytes()
                yield pa.record_batch([
                    row["doc_ids"].flatten(), pa.array(ends - sizes + row["start"][0].as_py()), pa.array(sizes),
                    pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends, sizes)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (placed.select("start", "n_ids", "vocabulary", "doc_ids", "n_tokens", "blocks")
            .mapInArrow(documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents and report each document's ids as read back from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), path, tokenizer_file(TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
