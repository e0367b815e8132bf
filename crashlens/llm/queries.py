"""The operators applied to whole tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.bpe import decode_ids, encode_texts
from crashlens.llm.clustering import cluster_vectors
from crashlens.llm.compression_rules import judge_compression
from crashlens.llm.decontamination import mark_benchmark_words
from crashlens.llm.jaccard_join import similar_components
from crashlens.llm.lexical_search import rank_documents
from crashlens.llm.licences import scan_licences
from crashlens.llm.nearest import top_inner_products
from crashlens.llm.page_text import extract_main_text
from crashlens.llm.quality import QualityModel, fit_quality_model, score_quality
from crashlens.llm.sharding import shard_by_bytes
from crashlens.llm.substring_dedup import remove_repeated_passages
from crashlens.session import scratch_dir

#: Score from which a document counts as good.
GOOD_SCORE = 0.7
#: A document is contaminated if at least one word in this many lies in a benchmark passage.
CONTAMINATED_ONE_IN = 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels no model is fitted on: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def contaminated():
    """Whether benchmark passages make up enough of a marked document."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))


def fitted_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """A quality model of ``docs``, from the labels that are not held out."""
    labels = table(spark, data_dir, "labels").select("doc_id", "quality").filter(~held_out())
    return fit_quality_model(docs.select("doc_id", "text"), labels)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"), output="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, on runs of five words."""
    return similar_components(table(spark, data_dir, "documents").select("doc_id", "text"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    shards = shard_by_bytes(table(spark, data_dir, "documents").select("doc_id", "text"), scratch_dir(spark, "slot_map"))
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of which items."""
    docs, items = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark")
    return mark_benchmark_words(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licences(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def token_ids_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    path = vocabulary_path()
    encoded = encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fitted_quality_model(spark, docs, data_dir), output="score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by exact integer inner product."""
    return top_inner_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    docs = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain counts of every document, and whether it compresses like ordinary text of its length."""
    return judge_compression(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among 16, after three rounds of moving their centroids."""
    return cluster_vectors(table(spark, data_dir, "embeddings"), k=16, rounds=3, size=64)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, by its words."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)
