"""Turns raw documents into sampled token sequences for training.

Stages run one after the other.  Each takes the documents that the stage
before it kept and returns a DataFrame, which is written as Parquet and read
again, so a lost executor costs one stage at most.  All but the last return
the columns of the documents table; mixing adds each document's ``position``
in the mix, by which the result is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiscope.llm import exact_dedup, mixing, segmentation, simhash, toxicity
from audiscope.llm.common import read_documents
from audiscope.llm.vocabulary import tokenizer_file
from audiscope.session import scratch_path
from audiscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that the lexicon learned from ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicate texts."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order in which every source keeps its target share."""
    return mixing.in_mixed_order(docs, position="position")


def segment_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample segmentations of every document into vocabulary pieces, in the order of the mix."""
    # Files are not read back in the order of their names, so the documents are put in order before sampling.
    ordered = docs.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
    return segmentation.sample_segmentations(ordered, tokenizer_file(segmentation.TOKENIZER), carried=["position"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("segmentation", segment_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage over the documents table; the result of each lies in the shared checkpoint folder."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
