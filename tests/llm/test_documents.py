"""Duplicates, mixing, toxicity and tokens of documents, against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from plantline.llm import byte_bpe, exact_dedup, jaccard_join, mixing, sharding, toxicity


def test_equal_texts_keep_the_largest_id(documents):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(documents).collect()}
    assert got >= {(1, 2, 2, False), (2, 2, 2, True), (4, 5, 2, False), (5, 5, 2, True), (9, 9, 2, True), (3, 3, 1, True)}
    digest = exact_dedup.exact_duplicates(documents).where("doc_id = 4").first()["text_sha256"]
    assert digest == hashlib.sha256(b"").hexdigest()
    left = exact_dedup.drop_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 5, 6, 7, 8, 9]
    assert exact_dedup.drop_duplicates(documents.limit(0)).count() == 0


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_texts_equal_brute_force(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(3, 90))]
        for _ in range(draw.randrange(1, 9)):
            changed = list(words)
            for _ in range(draw.randrange(0, 4)):
                changed[draw.randrange(len(words))] = "new"
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows), None), (len(rows) + 1, "")]
    sets = {i: shingles(t) for i, t in rows}
    links, group = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (512, 3):  # small blocks split every bucket
        got = jaccard_join.similar_texts(docs, block=block).collect()
        assert {r["doc_id"]: r["n_links"] for r in got} == links
        assert {r["doc_id"]: r["class_id"] for r in got} == group
    left = {r["doc_id"] for r in jaccard_join.drop_similar(docs).collect()}
    assert left == set(group.values())


def test_links_do_not_depend_on_how_texts_find_their_partners(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "new"])), (3, "a text without any partner at all"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)}
    for few in (1 << 20, 1):
        monkeypatch.setattr(jaccard_join, "FEW_IDS", few)
        assert {tuple(r) for r in jaccard_join.similar_texts(docs).select("doc_id", "class_id", "n_links").collect()} == want


def test_rows_without_an_id_have_no_class(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    got = {tuple(r) for r in jaccard_join.similar_texts(docs).select("doc_id", "class_id", "n_links").collect()}
    assert got == {(None, None, 0), (1, 1, 1), (2, 1, 1)}


def test_similar_texts_of_odd_rows(documents):
    got = {r["doc_id"]: r["class_id"] for r in jaccard_join.similar_texts(documents).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}
    assert jaccard_join.similar_texts(documents.limit(0)).count() == 0


def test_targets_reshare_what_full_sources_cannot_take():
    goal = mixing.targets({"b": 10, "a": 1000, None: 90}, (5, 2, 1), 3)
    assert goal["b"] == 30 and goal[None] == pytest.approx(1070 / 6) and goal["a"] == pytest.approx(1070 * 5 / 6)


def test_quotas_are_highest_quotients(spark):
    draw = random.Random(2)
    weights = [draw.randrange(1, 500) for _ in range(15)]
    quotients = sorted(((w / (2 * k + 1), i) for i, w in enumerate(weights) for k in range(60)), reverse=True)[:60]
    parties = spark.createDataFrame([(i, w, 60, 60) for i, w in enumerate(weights)], "id int, w long, seats long, most long")
    got = {r["id"]: r["quota"] for r in mixing.apportion(parties, [], "w", "seats", "most").collect()}
    assert got == {i: sum(j == i for _, j in quotients) for i in range(15)}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 40), "abc"[min(2, i % 7)]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, None)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, block_words=8, shard_words=5000).toPandas()
    assert len(got) == 3001 and (got["taken"] <= 3 * got["size"]).all() and (got["taken"] >= 0).all()
    for _, rows in got.groupby("source"):
        assert rows["taken"].sum() == pytest.approx(rows["target"].iloc[0], rel=0.01)
    again = mixing.mix_sources(docs.repartition(7), block_words=8, shard_words=5000).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, "w " * 50, "a") for i in range(400)] + [(400, "w " * 20, "b"), (401, "w " * 9, "c"), (402, "w " * 5, "c")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for source, size in (("b", 20), ("c", 14)):
        assert got.loc[got["source"] == source, "taken"].sum() == 3 * size
    few = mixing.mix_sources(spark.createDataFrame([(1, "w " * 30, "a"), (2, "w " * 30, "b"), (3, "w " * 30, "c")],
                                                   "doc_id long, text string, source string")).toPandas()
    assert (abs(few["taken"] - few["target"]) <= 0.5).all() and few["taken"].min() > 0


def test_mixed_documents_follow_the_mix_and_leave_texts_in_place(spark):
    rows = [(i, "w " * (i % 40), "abc"[i % 7 % 3] if i % 5 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    settings = {"block_words": 8, "shard_words": 5000}
    expected = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs, **settings).where("copies > 0").collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to all tasks
    try:
        got = mixing.mixed_documents(docs, **settings)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r["doc_id"]: r["count"] for r in got.groupBy("doc_id").count().collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(set(expected.values())) > 2


def test_toxicity_finds_insults_in_held_out_texts(spark):
    draw = random.Random(1)
    rows = []
    for i in range(1500):  # made-up texts; a fifth of them holds one of two insults
        words = [f"w{draw.randrange(300)}" for _ in range(30)]
        if i % 5 == 0:
            words[draw.randrange(30)] = draw.choice(["idiot", "scum"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.where("doc_id < 1000").select("doc_id", "toxic"))
    assert len(model.places) < 3000
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    held = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i >= 1000]
    assert np.mean(held) > 0.95


def test_toxicity_without_labels_or_text(spark, documents):
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, none)).collect()
    assert len(scores) == 10 and all(r["score"] == 0.5 for r in scores)


SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def encoder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.text_encoder(byte_bpe.read_ranks(byte_bpe.default_ranks()))


def test_ids_equal_the_tokenizer_library(encoder):
    library = tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=encoder.pairs.ranks, special_tokens={})
    draw = random.Random(4)
    letters = "abcdeth AB'sré 1٣²\n\t\x1c\x85 漢字😀.,!_ß"
    for _ in range(2000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(40))) + draw.choice(["", "aaaa" * 9, "the" * 5])
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_edits_and_appends_equal_encoding_anew(encoder):
    draw = random.Random(6)

    def some(n: int) -> bytes:
        return "".join(draw.choice("abthe rin") for _ in range(draw.randrange(n))).encode()

    for _ in range(300):
        text, new, more = some(80), some(9), some(9)
        begin = draw.randrange(len(text) + 1)
        end = draw.randrange(begin, len(text) + 1)
        edited = byte_bpe.PrefixEncoder(encoder.pairs, text)
        edited.replace(begin, end, new)
        edited.append(more)
        anew = byte_bpe.PrefixEncoder(encoder.pairs, text[:begin] + new + text[end:] + more)
        assert edited.text == anew.text and edited.last == anew.last and edited.tokens() == anew.tokens()


def test_decoded_texts_are_the_given_ones(documents, encoder):
    got = byte_bpe.token_digests(documents).join(documents.distinct(), "doc_id").distinct().collect()
    assert len(got) == 9
    for row in got:
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
    assert base64.b64decode("YQ==") in encoder.pairs.ranks


def test_shards_share_slots_evenly_and_keep_them():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.lookup_table(names, 4001), sharding.lookup_table(names[:-1], 4001)
    assert np.ptp(np.bincount(before)) <= 1
    stayed = before != 19
    assert (before[stayed] == after[stayed]).mean() > 0.9
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 4000)


def test_equal_keys_share_a_shard(documents):
    placed = sharding.assign_shards(documents, "source", ["a", "b", "c"], 101)
    assert placed.count() == 10 and placed.where("shard is null").count() == 0
    assert placed.select("source", "shard").distinct().count() == 4
