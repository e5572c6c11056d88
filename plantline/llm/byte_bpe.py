"""Byte-level BPE: exact encoding by a table of last tokens per prefix, and decoding.

For every prefix of a text exactly one token can end its encoding.  It is found from the tokens of
shorter prefixes alone, so a text can be extended, or changed in the middle, without encoding the
rest again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.words import in_pieces

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space up to there; no piece of the split crosses these.
RUN = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The split of one such run into pieces, each encoded on its own.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
#: Entries that a worker remembers of pieces and of token pairs; more are worked out anew.
MOST_KEPT = 250_000


class BytePairs:
    """A vocabulary of byte strings, each with its rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.bytes = ranks, {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for single bytes and tokens that merges never make."""
        if token not in self.halves:
            whole = self.bytes[token]
            parts = [whole[i:i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when one follows the other.

        Takes back the merges that made them, latest first.  At each step the tokens at the border
        must not have merged with one another before the merge taken back.
        """
        before = len(self.ranks) + 1
        while self.ranks.get(self.bytes[left] + self.bytes[right], before) >= before:
            last, made = self.split(left), self.split(right)
            if last and (made is None or left > right):
                before, left = left, last[1]
            elif made:
                # of equal merges the left one comes first, and that is the one across the border
                before, right = right + 1, made[0]
            else:
                return True
        return False

    def extend(self, text: bytes, last: list[int], end: int) -> None:
        """Add to ``last``, which holds the last token of each shorter prefix, those up to ``text[:end]``.

        Of all tokens that a prefix ends with, only one can stand behind the encoding of what is
        before it.
        """
        rank, fits = self.ranks.get, self.fits
        for stop in range(len(last) + 1, end + 1):
            for start in range(stop - 1, max(-1, stop - self.longest - 1), -1):
                token = rank(text[start:stop])
                if token is None:
                    continue
                pair = (last[start - 1] if start else -1, token)
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= MOST_KEPT:
                        fits.clear()
                    made = stop - start == 1 or self.split(token) is not None
                    fit = fits[pair] = made and (start == 0 or self.side_by_side(*pair))
                if fit:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def read_back(self, text: bytes, last: list[int]) -> list[int]:
        """The ids of ``text`` from its last tokens, from the end on."""
        end, ids = len(text), []
        while end:
            ids.append(last[end - 1])
            end -= len(self.bytes[ids[-1]])
        return ids[::-1]


class PrefixEncoder:
    """The encoding of one piece of text that grows or changes."""

    def __init__(self, pairs: BytePairs, text: bytes = b"") -> None:
        self.pairs, self.text, self.last = pairs, b"", []
        self.append(text)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is known of the text so far stays."""
        self.text += more
        self.pairs.extend(self.text, self.last, len(self.text))

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of ``text[begin:end]``.

        Prefixes before the change keep their tokens.  Behind it, as many equal tokens in a row as
        the longest token has bytes show that the rest is as before.
        """
        rest, old = self.text[end:], self.last[end:]
        self.text, self.last = self.text[:begin] + new + rest, self.last[:begin]
        same, start = 0, begin + len(new)
        while len(self.last) < len(self.text) and same < self.pairs.longest:
            at = len(self.last)
            self.pairs.extend(self.text, self.last, at + 1)
            same = same + 1 if at >= start and self.last[at] == old[at - start] else 0
        self.last += old[len(self.last) - start:] if len(self.last) < len(self.text) else []

    def tokens(self) -> list[int]:
        return self.pairs.read_back(self.text, self.last)


class Remembered(dict):
    """Results of ``work`` by text.  When full, it starts anew and takes over what is asked for again."""

    def __init__(self, work: Callable[[str], bytes]) -> None:
        super().__init__()
        self.work, self.older = work, {}

    def __missing__(self, text: str) -> bytes:
        result = self.older.get(text)
        if result is None:
            result = self.work(text)
        if len(text) < 64:
            if len(self) >= MOST_KEPT:
                self.older = dict(self)
                self.clear()
            self[text] = result
        return result


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit numbers."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs
        self.pieces, self.runs = Remembered(self.encode_piece), Remembered(self.encode_run)

    def encode_piece(self, piece: str) -> bytes:
        raw, last = piece.encode(), []
        if raw in self.pairs.ranks:
            return self.pairs.ranks[raw].to_bytes(4, "little")
        self.pairs.extend(raw, last, len(raw))
        return np.array(self.pairs.read_back(raw, last), "<u4").tobytes()

    def encode_run(self, run: str) -> bytes:
        """A run of one piece is remembered as a run alone."""
        pieces = PIECE.findall(run)
        return self.encode_piece(run) if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))

    def rest(self) -> None:
        """Give back the memory of older results; a worker may do other work next."""
        self.pieces.older, self.runs.older = {}, {}

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.runs.__getitem__, RUN.findall(text)))


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return lines.read()


@lru_cache(maxsize=2)
def text_encoder(ranks: bytes) -> TextEncoder:
    """One encoder per worker and vocabulary, so that what it has learnt serves all tasks."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return TextEncoder(BytePairs({base64.b64decode(token): int(rank) for token, rank in pairs}))


def default_ranks() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``: its whole text's ids as little-endian 32-bit numbers.

    Null and empty texts have no ids.  The driver reads the vocabulary, of fixed size, and broadcasts it.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks.value)
        for batch in batches:
            for begin, texts in in_pieces(batch["text"]):
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(begin, len(texts)),
                    "ids": pa.array([encoder.encode(t or "") for t in texts.to_pylist()], pa.binary())})
        encoder.rest()

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to every row of :func:`encode_texts`."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = text_encoder(ranks.value).pairs.bytes.__getitem__
        for batch in batches:
            for begin, ids in in_pieces(batch["ids"]):
                texts = [b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in ids.to_pylist()]
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(begin, len(ids)), "ids": ids,
                                       "decoded": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")).mapInArrow(
        decode, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` and SHA-256 of its ids and of the text decoded from them."""
    return decode_ids(encode_texts(docs, ranks_path), ranks_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
