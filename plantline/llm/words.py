"""Words and word shingles of whole texts as 64-bit hashes, computed in numpy for many texts at once.

A word is a run of letters and digits, lower-cased; every non-ASCII character counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
IN_WORD = np.array([chr(i).isalnum() or i > 127 for i in range(256)])
BASE = 0x100000001B3
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def in_pieces(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``most_bytes``, with each run's first position; a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    begin = 0
    ends = np.cumsum(sizes, dtype=np.int64)
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield begin, texts.slice(begin, end - begin)
        begin = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin, with the total at the end."""
    lower, end = pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), pa.scalar(" ", pa.large_string())
    apart = pc.binary_join_element_wise(lower, end, pa.scalar("", pa.large_string()))
    _, offsets, data = apart.buffers()
    text_at = np.frombuffer(offsets, dtype=np.int64)[apart.offset:apart.offset + len(apart) + 1]
    letters = np.frombuffer(data, dtype=np.uint8)[:text_at[-1]]
    edges = np.flatnonzero(np.diff(IN_WORD[letters].view(np.int8), prepend=np.int8(0)))
    first, end = edges[::2], edges[1::2]
    # with sums of letter x base ** position, a word is the difference of two sums, moved to position 0;
    # its length needs no place in the hash, as no letter is the zero byte
    size = 1 << max(20, int(len(letters)).bit_length())
    sums = np.cumsum(letters * powers(BASE, size)[:len(letters)], dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0)) if len(first) else sums[:0]
    moved = (sums[end - 1] - before) * powers(pow(BASE, -1, 1 << 64), size)[first]
    return mixed(moved), np.searchsorted(first, text_at)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text; a shorter text is one shingle, an empty one none."""
    words, begin = word_hashes(texts)
    factor = powers(0xD6E8FEB86659FD93, width + 1)[1:]
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        runs[:len(words) - k] += words[k:] * factor[k]
    for low, high in zip(begin[:-1], begin[1:], strict=True):
        if high - low >= width:
            run = np.sort(mixed(runs[low:high - width + 1]))
            yield run[np.append(True, run[1:] != run[:-1])]
        else:
            yield mixed((words[low:high] * factor[:high - low]).sum(keepdims=True)) if high > low else words[:0]
