"""Lines shared by many documents, against a plain count of all lines."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from honeyflow.llm import lines

SPACE = " \t\n\x0b\x0c\r"


def expected(rows):
    holders = defaultdict(list)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    for name, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-1 if name is None else name)
    for name, text in rows:
        all_lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != (-1 if name is None else name)
        kept = [line for line in all_lines if not gone(key(line))]
        most = max([len(holders[key(line)]) for line in all_lines if gone(key(line))], default=0)
        yield name, len(all_lines), len(all_lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest(), most


def test_shared_lines_equal_a_plain_count(spark, tmp_path):
    draw = random.Random(3)
    pool = ["Menu item number %d of the page" % i for i in range(40)] + ["日本語の行" * 4, "日本語の行" * 3, "", "short", "İ" * 20, "é" * 19 + "\x1f"]
    pad = lambda line: draw.choice(["", " ", "\t\r", "\x0b"]) + draw.choice([line, line.upper() if line.isascii() else line]) + draw.choice(["", " ", "\r"])
    texts = ["\n".join(pad(draw.choice(pool)) for _ in range(draw.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "\n", "x" * 200_000, "Menu item number 1 of the page\n" * 50, "only here, and long enough\n" * 3]
    rows = [*enumerate(texts), (5, texts[5]), (305, texts[305]), (305, texts[305]), (305, texts[305]), (None, pool[3])]
    spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, n_lines int").repartition(5) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = lines.deduplicated_documents(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == Counter(expected(rows))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    small = lines.without_shared_lines(docs, shard_bytes=500)
    assert small.columns == ["doc_id", "text", "n_lines", "n_dropped", "most_copies", "kept_text"]
    found = small.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256), "most_copies").collect()
    assert Counter(map(tuple, found)) == Counter(expected(rows))
    assert lines.without_shared_lines(docs.limit(0)).count() == 0


def test_every_key_gets_a_place_of_its_own():
    draw = np.random.default_rng(4)
    for n in (0, 1, 2, 63, 5000):
        keys = draw.integers(0, 2 ** 63, (n, 2)).astype(np.uint64)
        keys[: n // 2, 0] = 7  # half of each key alone is not enough to tell them apart
        places = lines.PerfectHash(keys).places(keys)
        assert sorted(places.tolist()) == list(range(n))
