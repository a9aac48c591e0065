"""Ready-made jobs over a folder of text tables: each reads its tables, applies one operator and adds digests."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.llm.decontamination import find_benchmark_items
from frontdesk.llm.language_model import score_texts
from frontdesk.llm.license_scan import find_licenses
from frontdesk.llm.near_duplicates import near_duplicates
from frontdesk.llm.quality_classifier import score_quality
from frontdesk.llm.quality_rules import judge_documents
from frontdesk.llm.sentencepiece_bpe import encode_and_decode
from frontdesk.llm.substring_dedup import remove_repeated_passages
from frontdesk.llm.tables import read_table
from frontdesk.llm.url_filter import judge_pages
from frontdesk.llm.vector_codes import compress_vectors
from frontdesk.llm.warc import read_archives, write_archives
from frontdesk.spark import scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the decimal ``doc_id`` modulo ``divisor``: a split into training and held-out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def tokenizer_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, judged by their address."""
    return judge_pages(read_table(spark, data_dir, "pages"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of documents, and whether quality rules keep them."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of documents, with digests of the ids and of the text decoded from them."""
    encoded = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded_text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of documents, learned from labels outside the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").where(id_remainder(4) != 2)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: size, digest and kind of every record."""
    archives = write_archives(read_table(spark, data_dir, "pages"), scratch_dir(spark, "warc"))
    return read_archives(archives).where("last_chunk").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 50 words that an earlier document has."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of documents under a model that six sevenths of them train."""
    return score_texts(read_table(spark, data_dir, "documents"), id_remainder(7) == 2)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of embeddings, with their errors, also summed per label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
