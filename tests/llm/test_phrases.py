"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from honeyflow.llm import phrases


def expected(rows, longest=3, least=10, covered=50, top=2000):
    counts, sizes = defaultdict(Counter), Counter()
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in often.items():
            if not any(len(q) > len(p) and 100 * b >= covered * a and inside(p, q) for q, b in often.items()):
                score, _, left, right = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top]):
            yield lang, i + 1, phrase.decode(), -a, left, right, sizes[lang], -score


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    words = "the The of and in river light é 日本 \x01a a\x00 x' İ".split(" ")
    text = lambda n: "".join(w + draw.choice([" ", " ", " ", "\t ", ". ", ", ", "\n"]) for w in draw.choices(words, range(1, len(words) + 1), k=n))
    made = [(draw.choice(["en", "de", None, "und"]), text(draw.randint(0, 60))) for _ in range(400)]
    return made + [("en", None), ("en", ""), ("en", " \t"), ("fr", "."), ("en", "of the " * 3000), ("en", "x" * 100_000), made[0], made[0]]


def test_collocations_equal_a_plain_count(spark, rows, tmp_path):
    spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, words int").repartition(4) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = phrases.document_collocations(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows)) and len(got) > 200


def test_small_groups_and_longer_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = phrases.collocations(docs, longest=4, least=5, covered=80, top=50, group_rows=300).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 4, 5, 80, 50))
    assert phrases.collocations(docs.limit(0)).count() == 0
