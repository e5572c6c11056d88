"""Ready-to-run jobs of this package over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import (
    byte_bpe, chat_format, exact_dedup, html_text, jaccard_join, mixing, prefix_trie, quality, sharding, token_alignment,
    toxicity, url_filter, vector_search,
)

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of similar documents and its number of links."""
    return jaccard_join.similar_texts(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    whole = vector_search.whole_number_vectors(_table(spark, base_dir, "embeddings"))
    return vector_search.top_inner_products(whole, whole.where(F.col("vec_id") % 20 == 0))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, base_dir, "documents").select("doc_id", "source"), "doc_id", SHARDS)


def perspective_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as a training sample for each of its participants."""
    return chat_format.rotate_perspectives(_table(spark, base_dir, "conversations"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's rule and verdict."""
    return url_filter.filter_urls(_table(spark, base_dir, "pages"), url_filter.rules_table(spark, URL_RULES))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model that has not seen the held-out labels."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, base_dir, "pages"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.token_digests(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, by a model that has not seen the held-out labels."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~quality.held_out(F.col("doc_id"))))
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are."""
    return token_alignment.align_tokens(_table(spark, base_dir, "documents"), digests=True).withColumnRenamed(
        "groups", "groups_sha256")


def shared_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prefix trie of all conversations, once each twenty of them share up to three opening turns."""
    turns = prefix_trie.numbered_turns(_table(spark, base_dir, "conversations"))
    first = F.col("conv_id") - F.col("conv_id") % 20
    return prefix_trie.prefix_nodes(prefix_trie.with_shared_openings(turns, first, F.crc32(F.col("conv_id").cast("string")) % 4))
