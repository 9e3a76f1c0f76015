"""A corpus pipeline: language filter, quality filter, near-duplicate removal, masking of personal data, packing.

Every stage takes the session, the documents that the stage before it kept and the corpus folder.
All but the last return the columns of the documents, whatever their names; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextide.llm import language_id, near_duplicates, packing, personal_data, quality
from lextide.session import scratch_path


def _apart(docs: DataFrame) -> DataFrame:
    """The same columns under names that no operator adds, so that none is overwritten."""
    return docs.toDF(*(f"in_{name}" for name in docs.columns))


def _back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents under their own names."""
    return found.select(*(F.col(f"`in_{name}`").alias(name) for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the corpus."""
    named = language_id.identify(_apart(docs), language_id.fit_language_models(docs), "in_text")
    return _back(named.where("accepted"), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _back(quality.assess(_apart(docs), model, "in_text").where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates."""
    return _back(near_duplicates.keep_one_of_each(_apart(docs), "in_doc_id", "in_text"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _back(personal_data.mask_personal_data(_apart(docs), "in_text"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and give each its place in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus folder's documents, each stage's result written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
