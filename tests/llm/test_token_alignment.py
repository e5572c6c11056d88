"""Aligned tokens of two tokenizers, against token by token comparison."""

from __future__ import annotations

from collections import Counter, defaultdict

from tokenizers import Tokenizer
import sentencepiece

from plantline.llm import token_alignment


def spans(ids: list[int], sizes: list[int]) -> list[tuple[int, int, int]]:
    ends = [sum(sizes[:i + 1]) for i in range(len(ids))]
    return list(zip(ids, [0, *ends], ends))


def test_links_groups_and_counts_equal_brute_force(spark):
    texts = ["The cat sat on the mat.", "the cats' mats, naïve café", " lead  two  spaces", "<|endoftext|> is text", None, "",
             "▁ is changed", "日本語 and 12345", "The cat sat on the mat.", "tab\tand\nline\n", "a" * 3000, "word " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    byte_level, pieces = token_alignment.default_vocabularies()
    first, second = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()

    def piece_bytes(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    links, rows = {}, {}
    for i, text in enumerate(texts):
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(map(piece_bytes, b)) != (f" {text}".encode() if text else b""):
            a, b = [], []
        left = spans(a, [len(bytes(alphabet[c] for c in first.id_to_token(t))) for t in a])
        right = spans(b, [len(piece_bytes(t)) for t in b])
        links[i], at = [], 0
        for x, begin, end in left:  # both sides ascend, so earlier tokens need no second look
            while right[at][2] <= begin:
                at += 1
            links[i] += [(y, x) for y, low, high in right[at:at + end - begin + 1] if low < end and high > begin]
        common = sorted({s[2] for s in left} & {s[2] for s in right})
        by_end = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((left, right)):
            group = 0
            for token, _, end in tokens:
                group += common[group] < end
                by_end[group][side].append(str(token))
        groups = ";".join("|".join(map(",".join, by_end[g])) for g in range(len(common)))
        rows[i] = [len(a), len(b), len(common), len(links[i]), groups]
    counts = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (y, _), count in counts.items():
        highest[y] = max(highest[y], count)
    want = {(i, *rows[i][:4], sum(counts[p] == highest[p[0]] for p in links[i]), sum(counts[p] for p in links[i]), rows[i][4])
            for i in rows}
    # small slabs, so that runs of many slabs are merged
    for slab in (1 << 21, 10):
        got = token_alignment.align_tokens(docs.repartition(3), slab_pairs=slab).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(texts)


def test_no_documents_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one")], "doc_id long, text string")
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0
    got = token_alignment.align_tokens(docs, digests=True).collect()
    assert len(got) == 3 and all(len(r["groups"]) == 64 for r in got)
    assert got.count(next(r for r in got if r["doc_id"] == 1)) == 2
