"""Small document tables for the corpus operators; all texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, shard string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table, with two extra columns whose names operators use themselves."""

    def make(texts, langs=None, sources=None):
        rows = [
            (i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, f"src{i % 3}"), len(t or ""), "x", None)
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, COLUMNS).repartition(3, "doc_id")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, repeated, oddly spaced and long texts."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(400)}" for _ in range(6000)]
    prose = " ".join(words)
    return [
        None, "", "   ", "one", "Two words", prose, prose, prose[:900], " ".join(words[100:180]) + "\nend",
        "Ünïcode　text with\todd  spaces \n\n and 'quotes' <|endoftext|> it's",
        "A b C d e F g H i J k", "a B c D e f G h i j K", "\x1c \x1f x\x0b\x0cy", "same line\nsame line\nother",
    ] + [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(40)]
