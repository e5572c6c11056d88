"""Which tokens of two tokenizers stand for the same bytes, and how often each pair of ids does so.

Pairs are counted over the whole corpus outside of memory.  Each slab of documents leaves its pairs,
and which documents hold them, as compressed runs in ascending order, parted by the second id.  A heap
merges the runs of all slabs, so that all pairs of one second id come together: their counts and the
highest of them are known at once and go back to the slabs.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.words import in_pieces
from plantline.session import shared_checkpoint_dir

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids of either vocabulary are below 2 ** ID_BITS, documents of a slab below 2 ** (63 - 2 * ID_BITS).
ID_BITS = 18
PLACE_BITS = 63 - 2 * ID_BITS
#: Parts that the pairs are dealt to by their second id.
RADIXES = 1024

DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64())]
SLAB = pa.schema([("slab", pa.int64()), ("place", pa.int32()), *DOCUMENT, ("groups", pa.string()),
                  ("radix", pa.int32()), ("pairs", pa.binary()), ("holders", pa.binary())])
SLAB_ROW = ("slab long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "radix int, pairs binary, holders binary")
RESULT = pa.schema([*DOCUMENT, ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups", pa.string())])
RESULT_ROW = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def byte_alphabet() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if it prints, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Alignment:
    """Groups and links of some texts; texts without tokens have none."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    #: Text, first and second id of every link.
    link_text: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    groups: list[str]


class TokenPairs:
    """Both tokenizers of one worker, and the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        known, alphabet = json.loads(byte_level), byte_alphabet()
        special = {t["id"] for t in known["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in known["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.first_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_size[list(ranks.values())] = [len(t) for t in ranks]
        self.second_size = np.array([len(t) for t in self.second_bytes])
        # ids as text with what follows them: more of their side, or its end
        self.written = [f"{i}{end}" for i in range(len(self.first_size)) for end in ",|"]
        self.written += [f"{i}{end}" for i in range(len(self.second_size)) for end in ",;"]

    def align(self, texts: list[str | None]) -> Alignment:
        first = [self.first.encode_ordinary(f" {t}") if t else [] for t in texts]
        second = self.second.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            # the first tokenizer only cuts bytes; the second may have changed them
            if b"".join(map(self.second_bytes.__getitem__, second[i])) != (f" {text}".encode() if text else b""):
                first[i], second[i] = [], []
        n_a, n_b = np.array([len(i) for i in first]), np.array([len(i) for i in second])
        a = np.fromiter(chain.from_iterable(first), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(second), np.int64, n_b.sum())
        # both sides cover the same bytes, so the ends of all texts' tokens can be compared at once
        a_end, b_end = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        ending = np.zeros(a_end[-1] + 1 if len(a) else 0, np.uint8)
        ending[a_end] = 1
        ending[b_end] += 2
        # between two neighbouring ends lies exactly one pair of overlapping tokens
        ending = ending[ending > 0]
        ends_a, ends_b, ends_group = ending != 2, ending > 1, ending == 3
        in_a, in_b, group = (np.cumsum(e) - e for e in (ends_a, ends_b, ends_group))
        text = np.repeat(np.arange(len(texts)), n_a)[in_a]
        n_groups = np.bincount(text[ends_group], minlength=len(texts))

        # a group's first ids stand before its second ones
        a_group, b_group = group[ends_a], group[ends_b]
        order = np.empty(len(a) + len(b), np.int64)
        before = np.append(0, np.cumsum(np.bincount(b_group)))
        order[np.arange(len(a)) + before[a_group]] = 2 * a + ends_group[ends_a]
        before = np.cumsum(np.bincount(a_group))
        order[np.arange(len(b)) + before[b_group]] = 2 * (len(self.first_size) + b) + ends_group[ends_b]
        stops = np.cumsum(n_a + n_b)
        groups = ["".join(map(self.written.__getitem__, part.tolist()))[:-1] for part in np.split(order, stops[:-1])]
        return Alignment(n_a, n_b, n_groups, text, a[in_a], b[in_b], groups)


@lru_cache(maxsize=2)
def token_pairs(byte_level: bytes, pieces: bytes) -> TokenPairs:
    """One pair of tokenizers per worker."""
    return TokenPairs(byte_level, pieces)


def packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.stack(columns).astype("<i8").tobytes(), 1)


def unpacked(run: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), "<i8").reshape(columns, -1)


def runs(keys: np.ndarray, times: np.ndarray) -> Iterator[dict]:
    """A slab's runs.  ``keys`` hold second id, first id and document, from high bits to low ones."""
    radix = (keys >> (PLACE_BITS + ID_BITS)) % RADIXES
    order = np.lexsort((keys, radix))
    keys, times, radix = keys[order], times[order], radix[order]
    starts = np.flatnonzero(np.diff(radix, prepend=-1))
    for low, high in zip(starts, [*starts[1:], len(keys)], strict=True):
        pair, place = keys[low:high] >> PLACE_BITS, keys[low:high] & ((1 << PLACE_BITS) - 1)
        new = np.diff(pair, prepend=-1) != 0
        begin = np.flatnonzero(new)
        yield {"radix": int(radix[low]), "pairs": packed(pair[begin], np.add.reduceat(times[low:high], begin)),
               "holders": packed(new, place, times[low:high])}


def counted(found: pa.Table) -> pa.Table:
    """For the runs of one radix: count of each pair over all runs, doubled, plus 1 if it is its second id's highest."""
    def by_second_id(number: int, run: bytes) -> Iterator[tuple]:
        pair, times = unpacked(run, 2)
        starts = np.flatnonzero(np.diff(pair >> ID_BITS, prepend=-1))
        for low, high in zip(starts, [*starts[1:], len(pair)], strict=True):
            yield int(pair[low] >> ID_BITS), number, pair[low:high], times[low:high]

    answers: list[list[np.ndarray]] = [[] for _ in range(len(found))]
    merged = heapq.merge(*(by_second_id(i, run) for i, run in enumerate(found["pairs"].to_pylist())), key=itemgetter(0))
    for _, same in groupby(merged, key=itemgetter(0)):
        _, numbers, pairs, times = zip(*same, strict=True)
        _, at = np.unique(np.concatenate(pairs), return_inverse=True)
        counts = np.zeros(at.max() + 1, np.int64)
        np.add.at(counts, at, np.concatenate(times))
        answer = (2 * counts + (counts == counts.max()))[at]
        for number, part in zip(numbers, np.split(answer, np.cumsum([len(p) for p in pairs])[:-1]), strict=True):
            answers[number].append(part)
    return pa.table({"slab": found["slab"], "radix": found["radix"],
                     "counts": pa.array([packed(np.concatenate(a)) for a in answers], pa.binary())})


def handed_back(slab: pa.Table, counts: pa.Table) -> pa.Table:
    """A slab's documents with the sums of what their pairs count."""
    known = dict(zip(counts["radix"].to_pylist(), counts["counts"].to_pylist(), strict=True))
    is_run = slab["radix"].is_valid()
    docs, held = slab.filter(slab["place"].is_valid()).sort_by("place"), slab.filter(is_run)
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for radix, holders in zip(held["radix"].to_pylist(), held["holders"].to_pylist(), strict=True):
        new, place, times = unpacked(holders, 3)
        count = unpacked(known[radix], 1)[0][np.cumsum(new) - 1]
        np.add.at(total, place, times * (count >> 1))
        np.add.at(best, place, times * (count & 1))
    return pa.table([*(docs[name] for name, _ in DOCUMENT), pa.array(best), pa.array(total), docs["groups"]], schema=RESULT)


def default_vocabularies() -> tuple[str, str]:
    """Byte-level BPE and pieces in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align_tokens(docs: DataFrame, vocabularies: tuple[str, str] | None = None, digests: bool = False,
                 slab_pairs: int = 1 << 21) -> DataFrame:
    """Align both tokenizations of every text of ``docs`` (``doc_id``, ``text``) and count linked ids.

    Returns one row per row: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the shortest
    runs of tokens that cover the same bytes; ``n_links``, the token pairs that share a byte; ``n_best``,
    the links whose pair of ids is the commonest of its second id in all of ``docs``; ``count_sum``, the
    sum over links of how many links hold their pair; and ``groups``, like ``5,7|2;9|4``, or its SHA-256
    if ``digests`` is set.  Both tokenizers read the text behind a space.  Null and empty texts, and
    those that a tokenizer changes, have no tokens: zeros and an empty ``groups``.

    A slab ends once it holds ``slab_pairs`` different pairs of ids and documents, so a task holds
    little at a time.  A pair is counted per slab first, so a frequent one costs no more than others.
    """
    spark = docs.sparkSession
    files = []
    for path in vocabularies or default_vocabularies():
        with open(path, "rb") as file:
            files.append(file.read())
    vocabulary = spark.sparkContext.broadcast(tuple(files))

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pairs(*vocabulary.value)
        slab, place, held = TaskContext.get().partitionId() << 32, 0, []

        def rows(found: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"slab": slab, **row} for row in found], schema=SLAB)

        def ended() -> Iterator[pa.RecordBatch]:
            keys, times = (np.concatenate(part) for part in zip(*held, strict=True))
            yield rows(list(runs(keys, times)))

        for batch in batches:
            for begin, texts in in_pieces(batch["text"]):
                found = both.align(texts.to_pylist())
                links = np.bincount(found.link_text, minlength=len(texts))
                groups = [hashlib.sha256(g.encode()).hexdigest() if g and digests else g for g in found.groups]
                ids = batch["doc_id"].slice(begin, len(texts)).to_pylist()
                yield rows([{"place": place + i, "doc_id": ids[i], "n_a": a, "n_b": b, "n_groups": g, "n_links": n, "groups": text}
                            for i, (a, b, g, n, text) in enumerate(zip(
                                found.n_a.tolist(), found.n_b.tolist(), found.n_groups.tolist(), links.tolist(), groups,
                                strict=True))])
                pair = (found.link_b << ID_BITS) + found.link_a
                held.append(np.unique((pair << PLACE_BITS) + found.link_text + place, return_counts=True))
                place += len(texts)
                if sum(len(k) for k, _ in held) >= slab_pairs:
                    yield from ended()
                    slab, place, held = slab + 1, 0, []
        if held:
            yield from ended()

    # written once: both readers below must see the same slabs
    folder = os.path.join(shared_checkpoint_dir(spark), f"aligned-{uuid.uuid4()}")
    docs.select("doc_id", "text").mapInArrow(slabs, SLAB_ROW).write.parquet(folder)
    written = spark.read.schema(SLAB_ROW).parquet(folder)
    counts = written.where("radix is not null").select("slab", "radix", "pairs").groupBy("radix").applyInArrow(
        counted, "slab long, radix int, counts binary")
    return written.drop("pairs").groupBy("slab").cogroup(counts.groupBy("slab")).applyInArrow(handed_back, RESULT_ROW)
