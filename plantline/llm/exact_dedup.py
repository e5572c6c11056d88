"""Exact duplicates of whole texts, combined in steps that no large group of copies can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _prepared(docs: DataFrame, salts: int) -> DataFrame:
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return docs.select("doc_id", text.alias("body"), F.sha2(text, 256).alias("text_sha256"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Class of equal texts of every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Returns one row
    per row: ``doc_id``, ``keep_id`` (largest doc_id of the class), ``group_size``, ``kept`` and
    ``text_sha256``.  Null ids lose to all others.  Rows that repeat both id and text are one
    document: they share the decision, and :func:`drop_duplicates` leaves one of them.

    Each task first combines the copies it has read, then copies of one digest and salt meet, then
    at most ``salts`` winners per text.  The text itself is a grouping key in every step, so equal
    digests alone never merge two texts.  Rows find their class by digest and salt, which spreads
    the largest class over ``salts`` tasks.
    """
    rows = _prepared(docs, salts)
    salted = rows.groupBy("text_sha256", "salt", "body").agg(F.max("doc_id").alias("top"), F.count("*").alias("n"))
    whole = salted.groupBy("text_sha256", "body").agg(
        F.max("top").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_set("salt").alias("salts"))
    classes = whole.select("text_sha256", "keep_id", "group_size", F.explode("salts").alias("salt"))
    return rows.drop("body").join(classes, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` without exact copies: of equal texts the row with the largest doc_id stays."""
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"), "text_sha256"]
    kept = exact_duplicates(docs).where("kept").select(*key).distinct()
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.sha2(text, 256).alias("text_sha256"))
    return (rows.select("row", *key).join(kept, ["id_key", "text_sha256"], "left_semi")
            .dropDuplicates(["id_key", "text_sha256"]).select("row.*"))
