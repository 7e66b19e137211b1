"""Corpus jobs over a data folder: each reads its whole table and returns one row per row.

Tables: ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Tokeniser files are those in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import (decontamination, html_text, language_model, multi_index, near_duplicates, quality,
                          repeated_text, sentencepiece_codec, sharding, token_counts, url_filter)

#: Listed hosts with all their subdomains, and the paths that start so.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with copies of a text in one shard.

    Sizes decide, so ``law`` is ``bytes``, and ``grown_shard``, a row's place
    among one shard more, is null: a ninth shard would repack them all.
    """
    return sharding.shard_by_size(_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and symbol counts of every document, and whether it is worth keeping."""
    return quality.judge_quality(_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and fingerprints of every document's ids and of the text decoded from them."""
    return sentencepiece_codec.round_trip(_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    return decontamination.judge_contamination(_table(spark, data_dir, "documents"),
                                               _table(spark, data_dir, "benchmark"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1,024 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), limit=1024)


def cut_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return repeated_text.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; one of each is kept."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"), size=2, percent=80)


def judge_page_urls(spark: SparkSession, data_dir: str, listed: DataFrame | None = None) -> DataFrame:
    """Host and path of every page's URL, the listed rule that decides and its verdict.

    Without a fitting rule, the addresses in ``listed`` (url) are blocked and all others allowed.
    """
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules, listed).select(
        "page_id", "host", "path", "rule", "verdict")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model trained on six sevenths of them."""
    return language_model.score_with_own_model(_table(spark, data_dir, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to each twentieth one."""
    return multi_index.find_nearest(_table(spark, data_dir, "embeddings"), every=20, top=20)
