"""Quality scores, against held-out labels."""

from __future__ import annotations

import random

import pytest

from plantline.llm import quality


@pytest.fixture()
def labelled(spark):
    """Made-up texts: plain ones are good, shouted ones bad."""
    draw, rows = random.Random(3), []
    for i in range(400):
        words = ["".join(draw.choice("aeilnorst") for _ in range(draw.randrange(2, 9))) for _ in range(draw.randrange(5, 60))]
        good = draw.random() < 0.7
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), int(good), "a clashing name"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")


def test_held_out_labels_are_met(labelled):
    test = quality.held_out(labelled["doc_id"])
    model = quality.fit_quality(labelled.drop("quality"), labelled.where(~test).select("doc_id", "quality"))
    got = quality.score_quality(labelled, model).join(labelled.where(test).select("doc_id", "quality"), "doc_id").collect()
    assert len(got) > 50
    assert sum((r["score"] >= 0.3) == bool(r["quality"]) for r in got) >= 0.97 * len(got)


def test_odd_texts_have_a_score_and_reruns_agree(labelled, documents):
    labels = labelled.select("doc_id", "quality")
    first, second = (quality.fit_quality(labelled.drop("quality"), labels) for _ in range(2))
    assert first.bias == second.bias and (first.pull == second.pull).all()
    scores = quality.score_quality(documents, first).collect()
    assert len(scores) == documents.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert {r["score"] for r in scores if r["doc_id"] == 4} == {r["score"] for r in scores if r["doc_id"] == 5}


def test_without_labels_or_documents(labelled, documents):
    model = quality.fit_quality(documents, labelled.select("doc_id", "quality").limit(0))
    assert {r["score"] for r in quality.score_quality(documents, model).collect()} == {0.5}
    assert quality.score_quality(documents.limit(0), model).count() == 0
    nothing = labelled.select("doc_id", (labelled["quality"] * None).alias("quality"))
    assert quality.fit_quality(documents, nothing).bias == 0.0
