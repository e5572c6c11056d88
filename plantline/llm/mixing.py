"""Mixing sources to target weights, in blocks of equal size apportioned by highest quotients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import shared_checkpoint_dir

#: Sources with fewer blocks than this, in their documents or their target, are dealt by the word.
FEW_BLOCKS = 100
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Mapping[str | None, int], weights: Sequence[float], max_passes: int) -> dict[str | None, float]:
    """Target size of each source: its weight's share of all sizes, at most ``max_passes`` times its own.

    Sources in code-point order, null last, take ``weights`` in turn.  What a source cannot take is
    shared by weight among the others, until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    result: dict[str | None, float] = {}
    left, open_weight = float(sum(sizes.values())), float(sum(weight.values()))
    # by the share at which each source is full: once one can take its part, all later ones can
    for s in sorted(names, key=lambda s: max_passes * sizes[s] / weight[s]):
        result[s] = min(float(max_passes * sizes[s]), left * weight[s] / open_weight) if open_weight else 0.0
        left, open_weight = left - result[s], open_weight - weight[s]
    return result


def apportion(parties: DataFrame, group: Sequence[str], weight: str, seats: str, limit: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group, dealt to its rows by highest quotients.

    Seat k (from 0) of a row has the quotient weight / (2k + 1), as Sainte-Lague has it.  Rounding
    weight x seats / total half a seat per row too low and too high encloses the result, so only the
    few seats in between are ranked.  No row gets more than ``limit``; rows without weight get none.
    """
    whole = Window.partitionBy(*group)
    total, rows = F.sum(weight).over(whole), F.count("*").over(whole)

    def rounded(shift: float) -> Column:
        share = F.col(weight) * (F.col(seats) + F.lit(shift) * F.col("rows")) / F.col("total")
        return F.least(F.greatest(F.floor(share + 0.5), F.lit(0)), F.col(limit)).cast("long")

    held = (parties.where(F.col(weight) > 0).withColumn("total", total).withColumn("rows", rows)
            .withColumn("low", rounded(-0.5)).withColumn("high", rounded(0.5) + 1)
            .withColumn("spare", F.col(seats) - F.sum("low").over(whole)))
    seat = held.withColumn("seat", F.explode(F.sequence("low", "high")))  # the first stands for the seats held
    quotient = F.when(F.col("seat") == F.col("low"), F.lit(float("inf"))).otherwise(
        F.when(F.col("seat") <= F.col(limit), F.col(weight) / (2 * F.col("seat") - 1)))
    keys = [c for c in parties.columns if c not in group]
    ranked = seat.withColumn("place", F.row_number().over(
        Window.partitionBy(*group).orderBy(quotient.desc_nulls_last(), *keys, "seat")))
    taken = (F.col("seat") == F.col("low")) | (
        (F.col("place") <= F.col("rows") + F.col("spare")) & (F.col("seat") <= F.col(limit)))
    return ranked.where(taken).groupBy(*parties.columns).agg(F.max("seat").alias("quota"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_passes: int = 3, seed: int = 17,
                block_words: int = 64, shard_words: int = 1_000_000) -> DataFrame:
    """How much of every document a mix of ``docs`` (``doc_id``, ``text``, ``source``) takes.

    The mix is as large as all documents together; see :func:`targets` for the sources' parts.
    Returns one row per document: ``doc_id``, ``size`` in words, ``source``, ``source_size``,
    ``target`` (its source's), ``taken`` (words taken, repeats counted) and ``copies`` (how often to
    use it when documents are kept whole).

    A source's documents are dealt to shards of about ``shard_words`` words by a seeded hash, and lie
    there one after the other, in seeded order, cut into equal blocks of about ``block_words`` words.
    Highest quotients first deal the mix's blocks to the sources, then each source's blocks to its
    shards.  For a source of few blocks each word is a block, and its target is what it gets, so that it
    comes near its target too.  A shard takes all its blocks as often as its quota allows, and for the rest a run of
    blocks from a seeded start; as documents lie in random order, so are those chosen.  One source
    may hold most rows: only a shard is ever ordered by one task.  Null or empty texts have size 0
    and are not taken.  Rows that repeat a doc_id and a size may swap places, with equal effect.
    """
    return _placed_documents(docs, weights, max_passes, seed, block_words, shard_words).select(
        "doc_id", "size", "source", "source_size", "target", "taken", "copies")


def _draw(seed: int) -> Column:
    """The place of a document in its source's seeded order."""
    return F.xxhash64("doc_id", F.lit(seed))


def _shard() -> Column:
    return F.pmod(F.shiftright("draw", 20), F.col("shards"))


def _placed_documents(docs: DataFrame, weights: Sequence[float], max_passes: int, seed: int, block_words: int,
                      shard_words: int) -> DataFrame:
    """The rows of :func:`mix_sources` with ``draw``, ``shard`` and the number of ``shards`` of the source."""
    shared_checkpoint_dir(docs.sparkSession)
    # every step below needs the sizes; counted once, they spare it the texts
    rows = docs.select("doc_id", word_count(F.col("text")).alias("size"), "source",
                       _draw(seed).alias("draw")).checkpoint()
    # one row per source of the mix, whose weights are set by hand
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goal = targets(sizes, weights, max_passes)
    spark = docs.sparkSession
    parts = spark.createDataFrame(
        [(s, n, goal[s], -(-n // shard_words) or 1, sum(sizes.values()) // block_words or 1,
          max_passes * n // block_words + max_passes,
          1 if min(n, goal[s]) < FEW_BLOCKS * block_words else block_words) for s, n in sizes.items()],
        "source string, source_size long, target double, shards long, seats long, most long, block long")
    dealt = apportion(parts.select("source", "target", "seats", "most"), [], "target", "seats", "most")
    parts = parts.drop("seats", "most").join(dealt.select("source", F.col("quota").alias("blocks")),
                                             parts["source"].eqNullSafe(dealt["source"]), "left").drop(dealt["source"]).withColumn(
        "blocks", F.when(F.col("block") == 1, F.round("target").cast("long")).otherwise(F.col("blocks")))
    plan = F.broadcast(parts.withColumnRenamed("source", "of"))
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "shard", _shard())

    place = ["source", "shard"]
    shards = placed.groupBy(*place).agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"),
                                        F.first("block").alias("block")).withColumn(
        "cuts", F.greatest(F.round(F.col("words") / F.col("block")), F.lit(1)).cast("long")).withColumn(
        "most", max_passes * F.col("cuts")).drop("block")
    quotas = apportion(shards, ["source"], "words", "blocks", "most").select(
        F.col("source").alias("of"), F.col("shard").alias("in"), "words", "cuts", "quota")
    before = Window.partitionBy(*place).orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lying = placed.withColumn("end", F.sum("size").over(before)).join(
        quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in")), "left")

    passes = F.floor(F.col("quota") / F.col("cuts"))
    start = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.col("cuts"))
    first = F.floor(start * F.col("words") / F.col("cuts"))
    last = F.floor((start + F.col("quota") % F.col("cuts")) * F.col("words") / F.col("cuts"))

    def inside(low: Column, high: Column) -> Column:
        """Words of [low, high) in the chosen run, which may go on from the shard's end to its start."""
        def overlap(shift: Column) -> Column:
            return F.greatest(F.least(high + shift, last) - F.greatest(low + shift, first), F.lit(0))
        return overlap(F.lit(0)) + overlap(F.col("words"))

    middle = F.col("end") - F.ceil(F.col("size") / 2)
    taken = F.when(F.col("size") > 0, passes * F.col("size") + inside(F.col("end") - F.col("size"), F.col("end")))
    copies = F.when(F.col("size") > 0, passes + inside(middle, middle + 1))
    return lying.select("doc_id", "size", "source", "source_size", "target",
                        F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
                        F.coalesce(copies, F.lit(0)).cast("int").alias("copies"), "draw", "shard", "shards")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_passes: int = 3, seed: int = 17,
                    block_words: int = 64, shard_words: int = 1_000_000) -> DataFrame:
    """Rows of ``docs`` as a mix holds them: each whole document as often as it is used, maybe never.

    A shard's documents are used equally often but for one run of them, which are used once more.  So two
    ranges of the seeded order tell for each shard how often to use a document, and texts stay where they
    are.  Needs distinct, non-null ids; rows without one are not used.
    """
    placed = _placed_documents(docs, weights, max_passes, seed, block_words, shard_words).where("size > 0 AND doc_id IS NOT NULL")
    # one small row per shard; stored, as the sources' numbers of shards are read from it too
    ranges = (placed.groupBy("source", "shards", "shard", "copies").agg(F.min("draw").alias("low"), F.max("draw").alias("high"))
              .groupBy("source", "shards", "shard").agg(F.max(F.struct("copies", "low", "high")).alias("more"),
                                                        F.min(F.struct("copies", "low", "high")).alias("less"))).checkpoint()
    sources = ranges.select(F.col("source").alias("of"), "shards").distinct()
    ranges = ranges.select(F.col("source").alias("in"), F.col("shard").alias("at"), "more", "less")
    # a run that goes on from the shard's end to its start lies around the others
    around = (F.col("more.low") < F.col("less.low")) & (F.col("more.high") > F.col("less.high"))
    uses = F.when(F.when(around, ~F.col("draw").between(F.col("less.low"), F.col("less.high")))
                  .otherwise(F.col("draw").between(F.col("more.low"), F.col("more.high"))), F.col("more.copies")).otherwise(
        F.col("less.copies"))
    named = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(WORD)).select(
        F.struct(*docs.columns).alias("row"), "source", _draw(seed).alias("draw"))
    found = (named.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of")))
             .join(F.broadcast(ranges), F.col("source").eqNullSafe(F.col("in")) & (_shard() == F.col("at"))))
    return found.select("row", uses.alias("uses")).where("uses > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("row.*")
