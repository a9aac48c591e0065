"""Prepares a training corpus: drops poor documents, near copies, repeated passages and benchmark leaks, then encodes.

Each stage takes the documents that the stage before it kept, and its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frontdesk.llm.decontamination import drop_contaminated
from frontdesk.llm.near_duplicates import keep_one_of_each_group
from frontdesk.llm.quality_classifier import keep_good_documents
from frontdesk.llm.queries import id_remainder, tokenizer_file
from frontdesk.llm.sentencepiece_bpe import encode_and_decode
from frontdesk.llm.substring_dedup import without_repeated_passages
from frontdesk.llm.tables import read_table
from frontdesk.spark import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; a held-out quarter of the labels is not learned from."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels").where(id_remainder(4) != 2))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has."""
    return without_repeated_passages(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    return encode_and_decode(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark decontamination", uncontaminated_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return what the last one made."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
