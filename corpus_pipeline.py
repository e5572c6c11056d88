"""From raw documents to token ids: drop toxic texts and copies, mix the sources, encode.

``run(spark, base_dir)`` applies every stage to the table ``documents`` of a folder.  Each stage
writes its rows as Parquet under ``spark.checkpoint.dir``, and the next one reads them from there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from plantline.llm import byte_bpe, exact_dedup, jaccard_join, mixing, toxicity
from plantline.session import shared_checkpoint_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents as often as the mix of sources uses them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, ready for training."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_similar),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's rows."""
    folder = os.path.join(shared_checkpoint_dir(spark), f"corpus-{uuid.uuid4()}")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        written = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
