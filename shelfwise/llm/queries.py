"""Corpus jobs over the tables of a folder, with production parameters.

Each function takes ``(spark, folder)``, applies one operator to every row of
its table and returns the whole result. Vocabulary files of tokenizers are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bit_fingerprints import Closeness, fingerprint_groups
from shelfwise.llm.fill_in_middle import fill_in_middle, restored_text
from shelfwise.llm.main_text import extract_main_text
from shelfwise.llm.near_duplicates import Similarity, near_duplicate_groups
from shelfwise.llm.packing import SequenceLimits, cut_documents, pack_pieces
from shelfwise.llm.personal_data import personal_data_spans
from shelfwise.llm.quality_classifier import quality_score, train
from shelfwise.llm.repetition import judge_repetition
from shelfwise.llm.sentence_pieces import encode_texts
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.web_archive import read_archive, write_archive
from shelfwise.session import new_run_dir

#: Score from which on a text counts as good.
LEAST_QUALITY = 0.3
#: Columns that the quality classifier pairs with words and structure.
QUALITY_METADATA = ("n_chars",)


def vocabulary(name: str) -> str:
    """The path of a tokenizer's vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        return encode_texts(documents(spark, folder), file.read())


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return judge_repetition(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: each document piece's sequence and place in it."""
    pieces = cut_documents(documents(spark, folder), vocabulary("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests, SequenceLimits(tokens=2048))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 85 percent alike."""
    return near_duplicate_groups(documents(spark, folder), Similarity(words=3, percent=85))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over a 1024-token context."""
    counts = count_tokens(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to a content-addressed archive and read its records back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = write_archive(pages, new_run_dir(spark, "web-archive"), captured="2014-06-30T00:00:00Z")
    return read_archive(spark, archive).select(
        F.col("record_id").cast(pages.schema["page_id"].dataType).alias("page_id"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"),
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def fold() -> Column:
    """The fold of a document, 0 to 4; fold 0 is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learned from the labels outside the held-out fold."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.filter(fold() != 0), metadata=QUALITY_METADATA)
    score = quality_score(docs, model, metadata=QUALITY_METADATA)
    scored = docs.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, with a digest of the strict matches."""
    found = personal_data_spans(documents(spark, folder))
    return found.withColumn("base_sha256", F.sha2("strict_spans", 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of its output and of the text restored from it."""
    found = fill_in_middle(documents(spark, folder))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return fingerprint_groups(documents(spark, folder), Closeness(words=4, bits=4))
