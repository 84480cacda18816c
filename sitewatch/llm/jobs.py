"""The corpus operators over a folder of tables.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``embeddings`` and ``pages``, and returns one row per document,
vector or page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm import backoff_model, jaccard_join, language_id, line_dedup, mixing, piece_tokens
from sitewatch.llm import quality_classifier, quality_rules, repeated_passages, vector_search, web_archive
from sitewatch.llm.common import read
from sitewatch.session import checkpoint_dir

ACCEPT = 0.7


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before dropping, lines dropped and a digest of what stays."""
    docs = line_dedup.drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of their decoded text."""
    model = piece_tokens.load_model()
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tokens = piece_tokens.encode_pieces(docs, model).drop("text")
    return piece_tokens.decode_pieces(tokens, model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.QualityModel:
    """The quality classifier, fitted on labels outside the held-out fold."""
    labels = read(spark, data_dir, "labels").where(fold(4) != 2)
    return quality_classifier.train_quality(read(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with one fold held out."""
    docs = read(spark, data_dir, "documents")
    model = language_id.train_languages(docs.where(fold(5) != 0))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cell, keep probability and whether it is sampled."""
    docs = mixing.mix(read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return docs.drop("text")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 90 percent equal three-word shingles."""
    return jaccard_join.similar_documents(read(spark, data_dir, "documents"), size=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector."""
    return vector_search.top_inner_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four of five folds."""
    docs = read(spark, data_dir, "documents")
    scored = backoff_model.score_texts(docs, fold(5) != 1)
    return scored.withColumn("held_out", fold(5) == 1)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents have in common."""
    return repeated_passages.repeated_passages(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures, perplexity bounds and the verdict on every document."""
    return quality_rules.filter_quality(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it reads back from an archive written for this run."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/web-archive-{uuid.uuid4().hex}"
    web_archive.write_archive(read(spark, data_dir, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
