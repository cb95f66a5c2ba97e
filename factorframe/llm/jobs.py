"""Jobs over a folder of tables: each takes a session and the folder and returns
one row per document, page, vector or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.llm import (archives, language, mixing, packing, quality, sharding, text_links,
                             text_scores, url_rules, vector_links, vector_search)
from factorframe.llm.batches import prepare_session
from factorframe.session import cut_lineage

HOST_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"),
              ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder, in a session whose tasks can use this package."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def left_out(remainder: int, of: int) -> Column:
    """Whether a document is kept out of training, by a checksum of its key."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources, weighted
    5 : 2 : 1 in turn and half as large again as the corpus."""
    sized = cut_lineage(read(spark, folder, "documents").select(
        F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size")),
        "sizes")
    return mixing.plan_copies(sized, weights=(5, 2, 1), share=1.5, most=2.0).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", left_out(0, 5))
    model = language.fit_language_model(documents.where("not held_out"))
    return language.identify_language(documents.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by rules for their hosts and paths."""
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"),
                                url_rules.rule_table(spark, HOST_RULES)).drop("url")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every tokenized document in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents").select("doc_id", "text"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a document is of good quality, learned from three quarters of
    the labelled ones."""
    measured = cut_lineage(quality.measure(read(spark, folder, "documents")), "statistics")
    measured = measured.withColumn("held_out", left_out(2, 4))
    model = quality.fit_quality_model(measured.where("not held_out"), read(spark, folder, "labels"))
    return quality.score_quality(measured, model).select(
        "doc_id", left_out(2, 4).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    rows = (read(spark, folder, "embeddings").where(vector_links.usable(F.col("embedding")))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
                    .alias("vector")))
    return vector_search.nearest(rows, rows.where("vec_id % 50 = 0"), k=5)


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings, their groups and the one of each to keep."""
    return vector_links.link_vectors(read(spark, folder, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector")), threshold=0.9)


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, by their word 5-grams."""
    return text_links.link_texts(read(spark, folder, "documents").select("doc_id", "text"),
                                 threshold=0.8, n=5)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record."""
    pages = read(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), F.col("html").cast("binary").alias("payload"))
    return archives.archive_roundtrip(pages, revisit_from=0).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a context tree and under word
    frequencies, both learned from six sevenths of the documents."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return text_scores.score_texts(documents.withColumn("training", ~left_out(2, 7))).select(
        "doc_id", left_out(2, 7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 uniformly shuffled shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(documents, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
