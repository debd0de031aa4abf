"""Turn a folder's documents into packed training sequences.

Each stage gets what the one before it kept: documents unlike trusted text go,
then exact and near copies, then credentials are blanked out, and what is left
is packed. Every stage is written as Parquet to the shared folder named by
``spark.checkpoint.dir`` and read again, so a lost executor costs one stage at
most.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.llm import credentials, exact_duplicates, near_duplicates, packing, quality_classifier
from ridestack.llm.frames import mark_row_keys
from ridestack.sources.tables import read_table
from ridestack.sources.workspace import ensure_checkpoint_dir, new_run_dir

#: Documents that share this percentage of their word sequences count as similar.
SIMILAR_PERCENT = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents like those labelled good, each row with a key by which later stages tell it from all others."""
    good = quality_classifier.drop_low_quality(docs, read_table(spark, sf_dir, "labels").where("quality = 1"))
    return mark_row_keys(good)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, SIMILAR_PERCENT)


def blank_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without their credentials."""
    redacted = credentials.redact_credentials(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("credentials", blank_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
