"""Cleaning of a document corpus for training, in stages.

Each stage takes the documents that the one before it kept and returns those
that it keeps; the last one returns their token ids. ``run`` writes every stage
to the shared folder and goes on from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.bpe import encode_texts
from crashlens.llm.components import stored
from crashlens.llm.decontamination import mark_benchmark_words
from crashlens.llm.jaccard_join import similar_components
from crashlens.llm.quality import score_quality
from crashlens.llm.queries import GOOD_SCORE, contaminated, fitted_quality_model, table, vocabulary_path
from crashlens.llm.substring_dedup import remove_repeated_passages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = score_quality(docs, fitted_quality_model(spark, docs, sf_dir), output="_score")
    return scored.filter(F.col("_score") >= GOOD_SCORE).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near copies, that of smallest id, and all documents without copies.

    Rows are told apart by a number of their own, as ids may repeat or be null; a
    null id counts as larger than all others.
    """
    # written once, as a number is only the row's own while the table is not read anew
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = similar_components(rows.select("_row", "text"), id_col="_row").filter("n_shingles > 0")
    members = rows.select("_row", "doc_id").join(groups.select("_row", "component_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    copies = members.join(members.groupBy("component_id").agg(first.alias("_first")), "component_id").filter("_row <> _first")
    return rows.join(copies.select("_row"), "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; those with passages that occurred before are left with their other words.

    A document that loses nothing keeps its text as it is, line breaks included;
    one that loses every word goes.
    """
    cut = remove_repeated_passages(docs, output="_kept")
    text = F.when(F.col("n_removed") > 0, F.col("_kept")).otherwise(F.col("text"))
    kept = cut.filter("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not made of benchmark passages to a noticeable part."""
    marked = mark_benchmark_words(docs, table(spark, sf_dir, "benchmark"))
    return marked.filter(~contaminated()).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary_path()).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus/" + name.replace(" ", "_"))
    return docs
