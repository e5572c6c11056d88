"""Similarity join of texts on the Jaccard index of their word shingles, with Bayesian pruning.

MinHash bands propose candidate pairs.  A pair's MinHash values are then compared a few at a time,
and the pair is dropped as soon as the posterior probability that it reaches the threshold falls
below a tolerance.  What is left is verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.components import connected_components
from plantline.llm.words import in_pieces, mixed, powers, shingle_sets
from plantline.session import shared_checkpoint_dir

#: Two texts at the threshold of 0.8 share no band with a probability of (1 - 0.8**5)**30, under 1 in 100,000.
BANDS, BAND_VALUES = 30, 5
VALUES = BANDS * BAND_VALUES
#: MinHash values compared between two looks at the posterior.
STEP = 15
PROFILE = "doc_id long, n_shingles int, set_low long, set_high long, bands array<int>, minima binary"
LINKS = "doc_id long, n_texts long, n_docs long, root long"
#: So many ids fit into every task.
FEW_IDS = 1 << 20


@lru_cache(maxsize=1)
def hash_family() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and addends of the MinHash functions; fixed, so that every run agrees."""
    draw = mixed(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32)
    return draw[:VALUES] | np.uint32(1), draw[VALUES:]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of one set of shingles; a long text is taken in pieces."""
    factor, addend = hash_family()
    narrow, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(VALUES, 2**32 - 1, np.uint32)
    for low in range(0, len(narrow), 4096):
        least = np.minimum(least, (narrow[low:low + 4096, None] * factor + addend).min(axis=0))
    return least


def profiles(docs: DataFrame) -> DataFrame:
    """Per text: its number of shingles, a 128-bit digest of their set, band keys and MinHash bytes."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = powers(0x9FB21C651E98DF25, BAND_VALUES + 1)[1:]
        for batch in batches:
            for begin, texts in in_pieces(batch["text"]):
                sets = list(shingle_sets(texts))
                least = np.stack([min_hashes(s) for s in sets])
                grouped = least.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
                bands = mixed((grouped * within).sum(axis=2)).astype(np.uint32).view(np.int32)
                digest = [[int(s.sum()), int(mixed(s).sum())] for s in sets]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(begin, len(texts)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int32()),
                    "set_low": pa.array(np.array([d[0] for d in digest], np.uint64).view(np.int64)),
                    "set_high": pa.array(np.array([d[1] for d in digest], np.uint64).view(np.int64)),
                    "bands": pa.array(list(bands), pa.list_(pa.int32())),
                    "minima": pa.array([m.tobytes() for m in least.astype(np.uint8)], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(profile, PROFILE)


@lru_cache(maxsize=8)
def needed_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest equal values among the first STEP, 2 STEP, ... that keep a pair.

    Under a uniform prior, m of n equal values leave the similarity's odds proportional to
    p**m (1 - p)**(n - m), where p allows for the 1 in 256 chance that bytes of unequal values agree.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    equal, least = grid + (1 - grid) / 256, []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            density = m * np.log(equal) + (n - m) * np.log1p(-equal)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                break
        least.append(m)
    return least


def surviving_pairs(left: np.ndarray, right: np.ndarray, band: np.ndarray, bands: np.ndarray, sizes: np.ndarray,
                    minima: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that may reach the threshold, each only in the first band that its texts share."""
    small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    keep = small >= threshold * large
    left, right = left[keep], right[keep]
    first = (bands[left] == bands[right]).argmax(axis=1) == band[left]
    left, right = left[first], right[first]
    equal = np.zeros(len(left), np.int64)
    for step, least in enumerate(needed_matches(threshold, tolerance)):
        part = slice(step * STEP, (step + 1) * STEP)
        equal += (minima[left, part] == minima[right, part]).sum(axis=1)
        keep = equal >= least
        left, right, equal = left[keep], right[keep], equal[keep]
    return left, right


def verified(left: np.ndarray, right: np.ndarray, sets: dict[int, np.ndarray], threshold: float) -> np.ndarray:
    """Whether each pair, ordered by ``left``, truly reaches the threshold."""
    good = np.zeros(len(left), bool)
    starts = np.flatnonzero(np.diff(left, prepend=-1))
    for low, high in zip(starts, np.append(starts, len(left))[1:], strict=True):
        own = sets[left[low]]
        while low < high:
            # some partners at a time, so that their shingles together stay small
            end, total = low, 0
            while end < high and (end == low or total + len(sets[right[end]]) <= 1 << 20):
                total, end = total + len(sets[right[end]]), end + 1
            others = [sets[r] for r in right[low:end]]
            found = np.concatenate(others)
            at = np.minimum(np.searchsorted(own, found), len(own) - 1)
            size = np.array([len(s) for s in others])
            shared = np.add.reduceat(own[at] == found, np.cumsum(size) - size, dtype=np.int64)
            good[low:end] = shared >= threshold * (len(own) + size - shared) - 1e-9
            low = end
    return good


def component_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each of ``n`` nodes' component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        moved = root.copy()
        np.minimum.at(moved, root[left], low)
        np.minimum.at(moved, root[right], low)
        moved = moved[moved]
        if (moved == root).all():
            return root
        root = moved


#: What tells a part of a bucket: its band and key, and the two blocks that meet there.
PART = ["band", "bucket", "one", "two"]


def pairs_in(end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one part, which ends at ``end``; some at a time, as each needs a few hundred bytes."""
    partners = end - np.arange(len(end)) - 1
    total, low = np.cumsum(partners), 0
    while low < len(end):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + (1 << 17), side="right")))
        left = np.repeat(np.arange(low, high), partners[low:high])
        offset = np.arange(len(left)) - np.repeat(np.cumsum(partners[low:high]) - partners[low:high], partners[low:high])
        yield left, left + 1 + offset
        low = high


def part_ends(rows: pa.Table) -> np.ndarray:
    """Where each part of ``rows`` ends; a part's rows follow one another."""
    columns = [rows[c].to_numpy() for c in PART]
    change = np.flatnonzero(np.any([np.diff(c, prepend=c[:1]) != 0 for c in columns], axis=0))
    return np.append(change[change > 0], len(rows))


def candidates(rows: pa.Table, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within the parts of ``rows`` that may be similar, by their MinHash values."""
    ends = part_ends(rows)
    band, one, two, block = (rows[c].to_numpy() for c in ("band", "one", "two", "block"))
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    minima = np.frombuffer(b"".join(rows["minima"].to_pylist()), np.uint8).reshape(-1, VALUES)
    sizes, found = rows["n_shingles"].to_numpy(), []
    for left, right in pairs_in(np.repeat(ends, np.diff(ends, prepend=0))):
        # two blocks of a split bucket meet here; pairs within one block are compared where it stands alone
        apart = (one[left] == two[left]) | (block[left] != block[right])
        found.append(surviving_pairs(left[apart], right[apart], band, bands, sizes, minima, threshold, tolerance))
    left, right = (np.concatenate(side) for side in zip(*found, strict=True))
    return left, right


def links(rows: pa.Table, threshold: float, tolerance: float) -> pa.Table:
    """Each text's number of links within its part, and the smallest text that they lead to."""
    left, right = candidates(rows, threshold, tolerance)
    used = np.unique(np.concatenate([left, right]))
    texts = rows["text"].combine_chunks().take(pa.array(used))
    sets = dict(zip(used.tolist(), (s for _, piece in in_pieces(texts) for s in shingle_sets(piece)), strict=True))
    good = verified(left, right, sets, threshold)
    left, right = left[good], right[good]
    ids, copies = rows["doc_id"].to_numpy(), rows["copies"].to_numpy()
    texts_linked = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
    docs_linked = (np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids)))
    at = np.flatnonzero(texts_linked)
    return pa.table({"doc_id": ids[at], "n_texts": texts_linked[at].astype(np.int64), "n_docs": docs_linked[at].astype(np.int64),
                     "root": ids[component_roots(len(ids), left, right)[at]]})


def by_part(work: Callable[[pa.Table], pa.Table], most_pairs: int = 1 << 19) -> Callable:
    """A task that does ``work`` on whole parts, whose rows follow one another: on as many as have ``most_pairs``, or one."""
    def some(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ends = part_ends(rows)
        pairs, low, done = np.cumsum(np.diff(ends, prepend=0) ** 2), 0, 0
        while low < len(ends):
            high = max(low + 1, int(np.searchsorted(pairs, done + most_pairs, side="right")))
            begin = ends[low - 1] if low else 0
            yield from work(rows.slice(begin, ends[high - 1] - begin)).to_batches()
            low, done = high, pairs[high - 1]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([*waiting, batch])
            # the last part may go on in the next batch
            ends = part_ends(rows)
            begin = int(ends[-2]) if len(ends) > 1 else 0
            if begin:
                yield from some(rows.slice(0, begin))
            waiting = rows.slice(begin).to_batches()
        if waiting:
            yield from some(pa.Table.from_batches(waiting))

    return task


def similar_texts(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6, block: int = 512) -> DataFrame:
    """Links between the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are similar enough.

    Returns one row per row: ``doc_id``; ``class_id``, the smallest doc_id that links lead to;
    ``text_id``, the smallest doc_id with the same shingles; ``n_links``, the number of other
    documents that reach ``threshold``, copies included; and ``n_text_links``, the number of other
    texts that do.  Rows that repeat a doc_id are not told apart; rows without one link to nothing and
    have no class.  Null and empty texts
    have no shingles and link to nothing; see :mod:`plantline.llm.words` for words and short texts.

    Texts with equal shingles are one text from the start.  Only texts that share a band with
    another are compared.  A bucket of more than ``block`` texts is split, and every two of its
    blocks meet in a task of their own, so no task holds a large bucket, and no pair leaves a task:
    it hands on each text's number of links and one edge that keeps the group together.
    """
    shared_checkpoint_dir(docs.sparkSession)
    known = profiles(docs.where("doc_id is not null")).checkpoint()
    same = ["n_shingles", "set_low", "set_high"]
    texts = known.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    firsts = known.join(texts.withColumnRenamed("text_id", "doc_id"), [*same, "doc_id"]).select(
        "doc_id", "n_shingles", "copies", "bands", "minima")
    entries = firsts.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = (entries.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
               .withColumn("blocks", F.ceil(F.col("n") / block).cast("int")))
    shared = entries.join(buckets, ["band", "bucket"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("band", "bucket", "blocks")).alias("meets"))

    mine = F.pmod(F.xxhash64("doc_id", "band"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (firsts.join(shared, "doc_id").withColumn("meet", F.explode("meets")).select("*", "meet.*").drop("meets", "meet")
             .withColumn("block", mine).withColumn("other", other)
             .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")))
    columns = [*PART, "block", "doc_id", "n_shingles", "copies", "bands", "minima"]

    def alike(rows: pa.Table) -> pa.Table:
        return rows.take(pa.array(np.unique(np.concatenate(candidates(rows, threshold, tolerance)))))

    # texts travel only to parts where their MinHash values leave a partner
    near = dealt.select(*columns).repartition(*PART).sortWithinPartitions(*PART)
    near = near.mapInArrow(by_part(alike), near.schema).checkpoint()
    # mostly few texts have a partner left; their ids then go to the texts, so that the other texts do not travel
    paired = near.select("doc_id").distinct()
    few = paired.limit(FEW_IDS + 1).count() <= FEW_IDS
    wanted = docs.select("doc_id", "text").join(F.broadcast(paired) if few else paired, "doc_id", "left_semi")
    found = near.join(wanted, "doc_id").select(*columns, "text").repartition(*PART).sortWithinPartitions(
        *PART).mapInArrow(by_part(lambda rows: links(rows, threshold, tolerance)), LINKS).checkpoint()

    groups = connected_components(found, "doc_id", "root").withColumnRenamed("node", "text_id")
    counted = found.groupBy(F.col("doc_id").alias("text_id")).agg(
        F.sum("n_texts").alias("n_texts"), F.sum("n_docs").alias("n_docs"))
    # copies of one text may be most rows, so the texts' results are joined first, then handed to the rows
    result = texts.join(groups, "text_id", "left").join(counted, "text_id", "left")
    alone = [F.lit(None).cast("long").alias(c) for c in ("doc_id", "class_id", "text_id")]
    nameless = docs.where("doc_id is null").select(*alone, *[F.lit(0).cast("long").alias(c) for c in ("n_links", "n_text_links")])
    return known.select("doc_id", *same).join(result, same, "left").select(
        "doc_id", F.coalesce("component", "text_id", "doc_id").alias("class_id"),
        F.coalesce("text_id", "doc_id").alias("text_id"),
        (F.coalesce("n_docs", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).alias("n_text_links")).unionByName(nameless)


def drop_similar(docs: DataFrame, **settings: float) -> DataFrame:
    """Rows of ``docs`` with one document left of each group of similar ones: that of the smallest doc_id.

    Rows without a doc_id stay; of rows that repeat a doc_id one stays.
    """
    gone = similar_texts(docs, **settings).where("doc_id != class_id").select("doc_id")
    named = docs.where("doc_id is not null")
    return named.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns).unionByName(
        docs.where("doc_id is null"))
