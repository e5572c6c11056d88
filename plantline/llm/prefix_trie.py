"""Prefix trie of conversations: which openings they share, and how much text that sharing saves.

A node is a distinct sequence of first turns, known by a 128-bit digest.  Conversations are dealt to
shards.  Each shard lays out its nodes in flat arrays, at slots that a minimal perfect hash of their
digests gives, and sums up subtrees from the deepest nodes to the root.  Sums of all shards add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.stats import global_row_number
from plantline.llm.words import mixed
from plantline.session import shared_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
KEY, PARENT = ["low", "high"], ["up_low", "up_high"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) by its place.

    Returns ``conv_id``, ``depth`` (from 1, by turn, null first; turns of equal number stand in an order
    that their content fixes), two 64-bit digests of role and text, and ``words``, parted by ASCII white
    space.  A null role or text counts as empty; rows without a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("said"), F.xxhash64(F.lit(1), text, role).alias("said_too"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    # the numbering runs through all conversations, so one of them may be of any length
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("said"), F.col("said_too")]
    numbered = global_row_number(turns, order, "at")
    first = numbered.groupBy("conv_id").agg(F.min("at").alias("first"))
    return numbered.join(first, "conv_id").select(
        "conv_id", (F.col("at") - F.col("first") + 1).alias("depth"), "said", "said_too", "words")


def with_shared_openings(turns: DataFrame, opening_of: Column, n_turns: Column) -> DataFrame:
    """Give each conversation the first ``n_turns`` turns of the one that ``opening_of`` names, in place of its own.

    Both are columns of ``conv_id``.  ``turns`` come from :func:`numbered_turns`.  A shorter conversation
    lends all its turns, an absent one none.  A conversation that has no turn left stays, with depth 0.
    """
    turns = turns.checkpoint()
    every = turns.groupBy("conv_id").agg(F.max("depth").alias("n")).withColumn("lender", opening_of).withColumn("lent", n_turns)
    length = every.select(F.col("conv_id").alias("lender"), F.col("n").alias("there"))
    every = every.join(length, "lender", "left").withColumn("there", F.least("lent", F.coalesce("there", F.lit(0)))).checkpoint()
    own = turns.join(every, "conv_id").where("depth > lent").withColumn("depth", F.col("depth") - F.col("lent") + F.col("there"))
    # no more than the longest opening of a conversation is lent
    longest = every.agg(F.max("lent").alias("longest"))
    lent = turns.join(F.broadcast(longest), F.col("depth") <= F.col("longest")).withColumnRenamed("conv_id", "lender").join(
        every, "lender").where("depth <= lent")
    none = every.select("conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in turns.columns[2:]])
    return own.select(*turns.columns).unionByName(lent.select(*turns.columns)).unionByName(none)


class SlotTable:
    """A minimal perfect hash: slots 0 to n - 1 for n distinct digests, each kept at its slot to check who asks.

    Digests that are alone at their place of a bit array get the next slots; the others go on to a
    smaller array, with another hash.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low, self.high, self.levels = np.empty_like(low), np.empty_like(high), []
        left, taken = np.arange(len(low)), 0
        while len(left):
            place = self._places(low[left], high[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = np.cumsum(alone) - 1 + taken
            self.levels.append((alone, slot))
            placed = alone[place]
            self.low[slot[place[placed]]], self.high[slot[place[placed]]] = low[left[placed]], high[left[placed]]
            left, taken = left[~placed], taken + int(placed.sum())

    @staticmethod
    def _places(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mixed(low.view(np.uint64) ^ mixed(high.view(np.uint64) + seed)) % np.uint64(size)).astype(np.int64)

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for unknown ones."""
        found, left = np.full(len(low), -1), np.arange(len(low))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._places(low[left], high[left], level, len(alone))
            hit = alone[place]
            at, who = slot[place[hit]], left[hit]
            found[who] = np.where((self.low[at] == low[who]) & (self.high[at] == high[who]), at, -1)
            left = left[~hit]
        return found


def subtree_sums(shard: pa.Table) -> pa.Table:
    """Per node of a shard: the leaves and savings that its rows bring to the node's subtree."""
    column = {name: shard[name].to_numpy() for name in shard.column_names}
    low, high = column["low"], column["high"]
    order = np.lexsort((high, low))
    new = np.append(True, (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0))
    slots = SlotTable(low[order[new]], high[order[new]])
    at = slots.find(low, high)
    depth, parent = (np.zeros(len(slots.low), np.int64) for _ in range(2))
    depth[at] = column["depth"]
    parent[at] = np.where(~column["first"], slots.find(column["up_low"], column["up_high"]), -1)
    sums = np.zeros((len(slots.low), 2), np.int64)
    np.add.at(sums, at, np.stack([column["leaves"], column["saved"]], axis=1))
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(sums, parent[level], sums[level])
    return pa.table({"low": slots.low, "high": slots.high, "leaves": sums[:, 0], "saved": sums[:, 1]})


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all texts of a key, joined by commas; a key's rows follow one another, in order."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("low", "high", "ids")), strict=True)

    for (low, high), texts in groupby(rows(), key=lambda row: row[:2]):
        digest = hashlib.sha256(next(texts)[2].encode())
        for text in texts:
            digest.update(b"," + text[2].encode())
        yield pa.record_batch({"low": [low], "high": [high], "ends_sha256": [digest.hexdigest()]})


def prefix_nodes(turns: DataFrame, piece: int = 4096, shard_rows: int = 1 << 15) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` come from :func:`numbered_turns` or :func:`with_shared_openings`.  Members of a node are
    the conversations that begin with it.  Returns ``conv_id`` (the smallest member), ``depth`` (0 for
    the root, of which all are members), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes of its subtree), ``saved_tokens`` (words that its subtree's turns hold beyond their
    first use) and ``ends_sha256``, a digest of the ascending ids of members that end there.  Without
    turns there are no nodes.

    A node's own figures are given to its smallest member alone, so that shards of whole conversations
    count each node once.  Conversations longer than ``piece`` turns are cut, and what later pieces
    bring is added to the end of earlier ones; so no conversation or opening needs a task of its own.
    """
    shared_checkpoint_dir(turns.sparkSession)
    root = turns.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), *[
        F.lit(0).cast("long").alias(c) for c in ("own_low", "own_high", "words")])
    own = turns.where("depth > 0").select(
        "conv_id", "depth", F.xxhash64("said", "depth").alias("own_low"), F.xxhash64("depth", "said_too").alias("own_high"), "words")
    part = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / piece)
    rows = own.unionByName(root).withColumn("piece", part)
    # a prefix's digest combines those of its turns, first within pieces, then with all pieces before
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("conv_id", "piece").agg(F.bit_xor("own_low").alias("all_low"), F.bit_xor("own_high").alias("all_high"))
    offsets = whole.select("conv_id", "piece", F.bit_xor("all_low").over(before).alias("off_low"),
                           F.bit_xor("all_high").over(before).alias("off_high")).where("piece > 0")
    rows = rows.withColumn("low", F.bit_xor("own_low").over(so_far)).withColumn("high", F.bit_xor("own_high").over(so_far)).join(
        offsets, ["conv_id", "piece"], "left")
    for key in ("low", "high"):
        rows = rows.withColumn(key, F.col(key).bitwiseXOR(F.coalesce(f"off_{key}", F.lit(0)))).withColumn(
            f"up_{key}", F.col(key).bitwiseXOR(F.col(f"own_{key}")))
    rows = rows.select("conv_id", "piece", "depth", *KEY, *PARENT, "words").checkpoint()

    nodes = rows.groupBy(*KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[
        F.min(c).alias(c) for c in ("depth", "piece", *PARENT, "words")]).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("up_low").alias("low"), F.col("up_high").alias("high")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    place = ["conv_id", "piece", "depth", *KEY, *PARENT]
    figures = nodes.select(*place, leaf.alias("leaves"), saved.alias("saved"))
    paths = rows.select(*place, F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    later = figures.where("piece > 0").groupBy("conv_id", (F.col("piece") - 1).alias("piece")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    carried = rows.where(F.col("depth") == (F.col("piece") + 1) * piece).join(later, ["conv_id", "piece"], "left").select(
        *place, *[F.coalesce(F.sum(c).over(from_end), F.lit(0)).alias(c) for c in ("leaves", "saved")])
    # what a piece sums up reaches earlier ones by those ends alone, never through a parent that a shard holds too
    first = ((F.col("depth") == 0) | ((F.col("piece") > 0) & (F.col("depth") == F.col("piece") * piece + 1))).alias("first")
    shards = rows.count() // shard_rows + 1
    shard = F.pmod(F.xxhash64("conv_id", "piece"), F.lit(shards)).alias("shard")
    sums = figures.unionByName(paths).unionByName(carried).select(
        shard, first, "depth", *KEY, *PARENT, "leaves", "saved").groupBy(
        "shard").applyInArrow(subtree_sums, "low long, high long, leaves long, saved long").groupBy(*KEY).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("last")).select("conv_id", "last.*")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ends = last.groupBy(*KEY, F.floor(F.col("conv_id") / 65536).alias("run")).agg(ids.alias("ids")).repartition(
        *KEY).sortWithinPartitions(*KEY, "run").select(*KEY, "ids").mapInArrow(
        joined_digests, "low long, high long, ends_sha256 string")

    parents = nodes.select(F.col("low").alias("up_low"), F.col("high").alias("up_high"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, PARENT).join(sums, KEY).join(ends, KEY, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
