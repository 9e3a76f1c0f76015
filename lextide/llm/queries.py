"""Ready-made queries over the tables of a corpus folder: each takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lextide.llm import exact_duplicates, language_id, licenses, near_duplicates, nearest, packing, personal_data, piece_lattice, quality, secret_scan, warc
from lextide.llm.text_spans import listed
from lextide.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _count(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _digest(kinds: tuple[str, ...]) -> list[Column]:
    return [*(_count(k) for k in kinds), F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")]


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the places of credentials, keys and other secrets in its text."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_digest(("assign", "access", "hex")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per piece of a document, its place in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the places of personal data in its text."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_digest(("email", "ip", "card", "phone")))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the class of near duplicates it belongs to."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, base_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its predicted language; a quarter of the documents is held out from learning."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    models = language_id.fit_language_models(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "text", "held_out"), models, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its quality counts and whether it is good enough to keep."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return quality.assess(docs, quality.fit_quality_model(docs, _table(spark, base_dir, "labels")), keep=["doc_id"])


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, by inner product of integer components, of every fiftieth vector."""
    vectors = _table(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    vectors = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    found = nearest.nearest(vectors, vectors.where(F.col("id") % 50 == 0), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the ids of its best segmentation into pieces, the next best ones, and whether decoding restores the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = piece_lattice.decode(piece_lattice.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), model), model)
    return found.select("doc_id", "ids", "score", "alternatives", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the licences whose notices it carries."""
    return licenses.find_licenses(_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back: per page, its record's type, payload size and digest."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, base_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).drop("url")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the size of its group of equal texts and the document with the largest id, which stays."""
    return exact_duplicates.exact_duplicates(_table(spark, base_dir, "documents").select("doc_id", "text"), keep="greatest")
