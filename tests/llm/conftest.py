"""A session whose workers find the package, and small tables made up for these tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Made-up documents: a null, an empty and a very long text, repeats, and a further column named like a result."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base, "a"), (2, base.upper(), "b"), (3, base.replace("word30", "other"), "a"), (4, None, None),
            (5, "", "b"), (6, "one two", "a"), (7, "One, two!", "c"), (8, " ".join(f"x{i % 977} y{i}" for i in range(40000)), "c"),
            (9, "you are 1 idiot", "a"), (9, "you are 1 idiot", "a")]
    return spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, size string")
