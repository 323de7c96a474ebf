"""Rows with every oddity the corpus jobs must take: nulls, blanks, repeats, long texts, extra columns."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and in to stone river light house green sound cloud paper wind table"


@pytest.fixture(scope="session")
def corpus(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choices(WORDS.split(), k=n)).capitalize() + "."
    shared = " ".join(f"{w}{i}" for i, w in enumerate(draw.choices(WORDS.split(), k=60)))
    texts = [prose(draw.randint(20, 120)) for _ in range(40)]
    texts += [None, "", " \n\t ", "a", "a" * 1500, "Ünïcode ΣΑΣ İ 日本 🙂 'S", prose(30_000), texts[0], texts[0],
              prose(40) + " " + shared + " " + prose(9), prose(30) + "\n" + shared, "word " * 400]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", None if i % 7 == 0 else "en", "x", 1.5) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[3], "s1", "en", "x", None)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, lang string, words string, n_words double").repartition(3)


@pytest.fixture(scope="session")
def texts(corpus):
    return [(r["doc_id"], (r["text"] or "").encode()) for r in corpus.select("doc_id", "text").collect()]
