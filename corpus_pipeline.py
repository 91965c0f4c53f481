"""Prepares a text corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps,
with the columns of ``documents``; the last returns packed pieces. ``run``
writes what a stage returns and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import near_duplicates, packing, personal_data, toxicity
from shelfwise.llm.queries import tokenizer_path, toxicity_model
from shelfwise.session import work_path
from shelfwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity classifiers don't reject."""
    scored = toxicity.score_documents(docs, toxicity_model(spark, base), "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.REJECT).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences of at most 1,024 ids."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base``."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
