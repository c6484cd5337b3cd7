"""From raw documents to packed training sequences.

``STAGES`` lists the steps in their order. Each takes the session, the documents that
the step before left, and the folder of the input tables, and returns a table. All
but the last return documents with the columns they came with. ``run`` writes each
result to the shared folder and reads it back for the next step, so a lost
executor costs no more than the step it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.near_duplicates import keep_one_of_each_group
from shelfwise.llm.packing import SequenceLimits, cut_documents, pack_pieces
from shelfwise.llm.personal_data import mask_personal_data
from shelfwise.llm.quality_classifier import quality_score, train
from shelfwise.llm.queries import LEAST_QUALITY, QUALITY_METADATA, vocabulary
from shelfwise.llm.repetition import keep_unrepetitive
from shelfwise.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), metadata=QUALITY_METADATA)
    return docs.filter(quality_score(docs, model, metadata=QUALITY_METADATA) >= LEAST_QUALITY)


def unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return keep_unrepetitive(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked and their length brought up to date."""
    masked = docs.withColumn("text", mask_personal_data(docs))
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their place in sequences of 2048 tokens."""
    pieces = cut_documents(docs, vocabulary("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SequenceLimits(tokens=2048))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", unrepetitive),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
