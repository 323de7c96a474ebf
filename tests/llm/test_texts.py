"""Corpus jobs against plain implementations on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from honeyflow.llm import bpe, divergence, licenses, markov, mixing, quality, repeats, simhash, urls, vectors
from honeyflow.operators.components import connected_components, spanning_links


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_encoding_equals_the_tokenizers_library(corpus, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tool = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    got = bpe.encode_texts(corpus, keep=["doc_id"])
    expected = []
    for name, text in texts:
        ids = tool.encode(text.decode(), add_special_tokens=False).ids
        expected.append((name, tuple(ids), tool.decode(ids, skip_special_tokens=False)))
    assert Counter((r[0], tuple(r[1]), r[2]) for r in got.collect()) == Counter(expected)
    draw = random.Random(1)
    local = bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for _ in range(3000):
        text = "".join(draw.choices("aabeinst 's'tΣéÀ\x1c\x8512½<|>\n", k=30)) + draw.choice(["", "<|endoftext|>"])
        assert np.frombuffer(local.encode(text)[0], np.int32).tolist() == tool.encode(text, add_special_tokens=False).ids


def test_repeated_stretches(corpus, texts):
    length = 200
    often = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = []
    for name, text in texts:
        cut = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if often[text[i:i + length]] > 1:
                cut[1 + i:1 + i + length] = True
        kept = bytes(b for b, c in zip(text, cut[1:]) if not c)
        expected.append((name, len(text), int(cut.sum()), int((cut[1:] & ~cut[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    for options in ({}, {"large_group": 500}):  # the second sends most anchors through the hash match
        got = repeats.without_repeats(corpus, keep=["doc_id"], **options).select(
            "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256))
        assert rows(got) == Counter(expected)


def test_suffix_array_sorts_suffixes():
    draw = random.Random(2)
    for n in range(50):
        text = draw.choices([1, 2, 3], k=n)
        assert repeats.suffix_array(np.array(text, np.int64)).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks(2)
    for i in range(64):
        for j in range(i, 64):
            assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


@pytest.mark.parametrize("group_size", [200_000, 20])
def test_fingerprint_links_equal_all_pairs(spark, group_size):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(5)]
    found = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(120)}
    prints = np.array(sorted(found), np.uint64)
    df = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint bigint")
    links = simhash.link_fingerprints(df, 2, group_size)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2, 1))
    root = spanning_links(len(prints), a, b)
    mine = [got.get(int(x), int(x)) for x in prints.view(np.int64)]
    assert len(set(zip(mine, root))) == len(set(mine)) == len(set(root))


def test_large_groups_are_searched_by_sorting():
    draw = np.random.default_rng(0)
    prints = np.unique(draw.integers(0, 2 ** 14, 3000).astype(np.uint64))
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2, 1))
    assert np.array_equal(simhash.near_pairs(prints, 2, 2 ** 14 - 1), spanning_links(len(prints), a, b))


def test_near_duplicates_take_odd_rows(corpus, texts):
    got = simhash.near_duplicates(corpus).collect()
    marks = {name: simhash.fingerprint(t, 3) for name, t in texts}
    assert len(got) == len(texts)
    assert all(np.int64(r["fingerprint"]).view(np.uint64) == marks[r["doc_id"]] for r in got)
    blank = {r["component_id"] for r in got if r["doc_id"] in (40, 41, 42)}
    assert blank == {40}
    assert simhash.deduplicated(corpus).where("doc_id in (47, 48)").count() == 0


def test_word_scores_and_sequence_likelihood(corpus, texts):
    held_out = lambda name: name is not None and name % 5 == 0
    got = markov.score_texts(corpus, F.col("doc_id") % 5 != 0, keep=["doc_id"]).collect()
    tokens = [(name, t.lower().split() + [b""]) for name, t in texts]
    seen = Counter(w for name, ws in tokens if name is not None and not held_out(name) for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    expected = Counter((name, len(ws), sum(seen[w] > 0 for w in ws), total, round(sum(
        math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws), 3)) for name, ws in tokens)
    assert Counter((*r[:4], round(r[4], 3)) for r in got) == expected
    assert all(math.isfinite(r["model_score"]) for r in got)

    draw = np.random.default_rng(1)
    share = lambda *shape: (x := draw.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = markov.StateModel(share(2), share(2, 2), share(2, 3))
    sequences = [draw.integers(0, 3, n).astype(np.uint16) for n in (4, 1, 6)]
    batch = markov.Batch([s.tobytes() for s in sequences])
    for at, value in zip(batch.order, batch.forward(model)[0]):
        paths = 0.0
        for path in np.ndindex(*[2] * len(sequences[at])):
            p = model.start[path[0]]
            for t, state in enumerate(path):
                p *= model.emits[state, sequences[at][t]] * (model.moves[path[t - 1], state] if t else 1)
            paths += p
        assert math.isclose(value, math.log(paths), rel_tol=1e-9)
    start, moves, emitted = batch.expected(model)
    assert np.allclose([start.sum(), moves.sum(), emitted.sum()], [3, 8, 11], rtol=1e-5)


def test_mix_meets_its_targets(corpus, texts):
    sizes = mixing.with_size(corpus, ["doc_id", "source"])
    got = mixing.take(sizes, *mixing.plan_mix(sizes, shards=4))
    again = mixing.take(sizes, *mixing.plan_mix(sizes, shards=4))
    named = lambda df: rows(df.select("doc_id", F.col("shards").cast("string")))
    assert named(got) == named(again)
    table = got.select("source", "size", "source_size", "target", F.size("shards").alias("times")).collect()
    assert len(table) == len(texts) and all(r["times"] <= 2 for r in table)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in table}
    assert math.isclose(sum(t for _, t in targets.values()), 1.5 * sum(s for s, _ in targets.values()), rel_tol=1e-9)
    for source, (size, target) in targets.items():
        mine = [r for r in table if r["source"] == source]
        assert target <= 2 * size + 1e-6
        assert abs(sum(r["times"] * r["size"] for r in mine) - target) <= max(r["size"] for r in mine)


def test_every_shard_has_a_partition(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 700).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    sizes = mixing.with_size(df, ["doc_id", "source"])
    taken = mixing.take(sizes, *mixing.plan_mix(sizes, shards=64)).where("size > 0")
    want = Counter((r["doc_id"], s) for r in taken.collect() for s in r["shards"])
    got = mixing.mixed(df, shards=64).select("doc_id", F.spark_partition_id()).collect()
    assert Counter(map(tuple, got)) == want
    assert len({part for _, part in want}) == 64


def test_frequent_words_are_those_of_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(markov, "FREQUENT", 50)
    counts = spark.range(0, 4000, 1, 40).select(F.concat(F.lit("word-"), F.col("id")).cast("binary").alias("word"), (F.col("id") * 7 % 4001).alias("n"))
    model = markov.fit_words(counts)
    most = sorted(((i * 7 % 4001, f"word-{i}".encode()) for i in range(4000)), key=lambda p: (-p[0], p[1]))[:50]
    assert list(model.counts.items()) == [(word, n) for n, word in most]


def test_splitting_tree_deals_every_block():
    dealt = mixing.deal_blocks(np.array([50, 7, 0, 13]), 6, seed=1)
    assert dealt.sum(axis=0).tolist() == [50, 7, 0, 13]
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 3


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    made = [(i, (centres[i % 6] + 0.12 * draw.normal(size=12)).tolist(), i % 2) for i in range(300)]
    made += [(300, made[0][1], 0), (301, [0.0] * 12, 0), (302, None, 1), (303, [None] + [1.0] * 11, 1),
             (304, [float("nan")] * 12, 0), (305, made[1][1], None), (306, [1.0, 2.0], 0), (307, [], 0)]
    df = spark.createDataFrame(made, "vec_id bigint, embedding array<float>, label int")
    good = [r for r in df.collect() if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    close = np.array([[a[2] == b[2] and len(a[1]) == len(b[1]) and a[0] != b[0]
                       and np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93 for b in good] for a in good])
    root = spanning_links(len(good), *np.nonzero(close))
    expected = {r[0]: (0, r[0]) for r in made} | {
        r[0]: (int(close[i].sum()), good[root[i]][0]) for i, r in enumerate(good)}
    for block in (2048, 16):
        got = {r[0]: (r[1], r[2]) for r in vectors.near_vectors(df, block=block).collect()}
        assert got == expected


@pytest.mark.parametrize("directions", [64, 3])
def test_long_vector_links_equal_all_pairs(spark, directions):
    draw = np.random.default_rng(6)
    if directions == 64:
        made = np.repeat(draw.normal(size=(150, 64)), 12, axis=0) + 0.25 * draw.normal(size=(1800, 64))
    else:  # one large group that varies along few directions and is cut into many lists
        made = draw.normal(size=(1800, directions)) @ draw.normal(size=(directions, 64)) + 0.01 * draw.normal(size=(1800, 64))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(made)], "vec_id bigint, embedding array<double>, label int")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    np.fill_diagonal(near, False)
    root = spanning_links(len(made), *np.nonzero(near))
    assert near.sum() > 1000
    assert sorted(map(tuple, vectors.near_vectors(df).collect())) == list(zip(range(1800), near.sum(axis=1), root))


def test_license_phrases_and_blocks(spark, texts):
    made = ["Released under the MIT License.", "cc by-nc, CC BY NC cc by nc", None, "", "license under mit the",
            "x\nThis work is licensed under the GNU Public License, version 3!\ny", "Apache License, Version 2.0 under the mit license",
            "a\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
            "released " + "far apart " * 9 + "under " + "far apart " * 9 + "the license", "the license of " * 50 + "the GNU mit",
            "Released under the GPL License", "Licensed under CC BY 4.0", "This work is licensed under the GNU Lesser General Public License version 3",
            "This work is licensed under the GNU General Public License version 2", "This work is licensed under the GNU General\nPublic License, version 3"]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    got = licenses.find_licenses(df, licenses.PHRASES, licenses.NOTICES).collect()
    for r, text in zip(sorted(got), made):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        starts = [i for p in licenses.PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        assert (r["n_words"], r["n_phrases"]) == (len(words), len(starts))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        blocks = [(i, n.label, round(held / len(t), 6)) for n in licenses.NOTICES
                  for i, word in enumerate(words) if word in (t := set(n.text.split()))
                  and (held := len(t & (window := set(words[i:i + 2 * len(n.text.split())])))) >= 0.8 * len(t)
                  and window >= set(n.needs.split()) and not window & set(n.excludes.split())]
        assert sorted((b["block"], b["label"], round(b["containment"], 6)) for b in r["blocks"]) == sorted(blocks)
    labels = [{b["label"] for b in r["blocks"]} for r in sorted(got)]
    assert labels[7:9] == [{"bsd"}, set()]  # over a line break, and words scattered over one line
    assert labels[10:] == [set(), set(), set(), set(), {"gpl-3"}]  # other licenses share most of the words


def test_rules_count_repeats_and_keep_prose(corpus, texts):
    got = divergence.describe_divergence(corpus, divergence.language_references(corpus), keep=["doc_id"])
    expected = []
    for name, text in texts:
        words = text.split()
        often = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if often[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        expected.append((name, len(words), sum(len(w.decode()) for w in words), len(inside)))
    assert rows(got.select("doc_id", "n_words", "word_chars", "n_repeat_words")) == Counter(expected)
    assert divergence.distance(np.array([1.0, 1]), np.array([2.0, 2])) == 0
    assert divergence.distance(np.array([1.0, 0]), np.array([0.0, 2])) == 1


def test_common_words_may_be_long(spark):
    # Made-up texts: common words of many bytes, one of them over the length that references hold.
    usual, other = "только которые можно " + "ยาว" * 9 + " ", "совсем другие слова здесь "
    df = spark.createDataFrame([(i, usual * 20, "ru") for i in range(50)] + [(50, other * 20, "ru")],
                               "doc_id bigint, text string, lang string")
    got = rows(divergence.describe_divergence(df, divergence.language_references(df)).select("doc_id", "word_distance"))
    assert all(far < 0.2 if name < 50 else far > 0.9 for name, far in got)


def test_every_language_has_its_reference(spark):
    # Made-up texts: many languages in Latin script, and a smaller one in another.
    made = [(i, "some words in letters of one script " * 3, f"l{i}") for i in range(1005)] + [(1005, "यह एक छोटा पाठ है", "hi")]
    df = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    got = divergence.describe_divergence(df, divergence.language_references(df))
    assert got.where("char_distance > 0.001 or word_distance > 0.001").count() == 0 and got.count() == len(made)


def test_url_rules_and_verdicts(spark):
    made = ["http://a.NET/x", "http://example.net/en/1?q", "https://w.example.com/de/2#t", "http://b.org/fr/", "http://net",
            "http://xnet/", "no scheme", None, "http://c.org?u=://net/", "http://good.com/page"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(made * 5)], "page_id bigint, url string, host string")
    got = urls.filter_urls(df, urls.DOMAIN_RULES).orderBy("page_id").limit(10).collect()
    assert [r["rule"] for r in got] == ["net/", "example.net/en/", "example.com/de/", "org/fr/"] + [None] * 6
    assert [r["host"] for r in got[4:9]] == ["net", "xnet", "", "", "c.org"]
    assert [r["verdict"] for r in got[:4]] == ["block", "allow", "block", "allow"]
    assert all(r["verdict"] in ("allow", "block") for r in got)


def test_url_trees_judge_hosts_by_how_they_are_written(spark):
    # Made-up hosts: unwanted ones have hyphens, and only half of their words are known.
    draw = random.Random(8)
    plain, known, new = ["river", "stone", "paper", "garden"], ["casino", "pills", "spam"], ["lottery", "replica", "miracle"]
    made = [(i, f"http://{draw.choice(plain)}{i % 50}.com/{draw.choice('ab')}/{i}") for i in range(400)]
    made += [(i, f"http://{draw.choice(known if i % 2 else new)}-{draw.choice('abc')}{i % 9}.com/{i}") for i in range(400, 500)]
    df = spark.createDataFrame(made, "page_id bigint, url string").withColumn("length", F.lit("mine"))
    told = F.when(F.col("page_id") % 2 == 1, (F.col("page_id") >= 400).cast("int"))  # odd ids are labelled
    got = urls.filter_urls(df, urls.DOMAIN_RULES, label=told).where("page_id % 2 = 0").collect()
    assert {r["rule"] for r in got} == {None} and {r["length"] for r in got} == {"mine"}
    assert all((r["verdict"] == "block") == (r["page_id"] >= 400) for r in got)
    labels = df.select(urls.unwanted_host(F.col("url")).alias("label"), "page_id").collect()
    assert all(r["label"] == (r["page_id"] >= 400 and r["page_id"] % 2) for r in labels)


def test_quality_rules_tell_held_out_documents(spark, medium):
    got = quality.scored_documents(spark, medium)
    judged = got.where("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    right, most = judged.select(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality")).first()
    assert right > most and right > 0.95


def test_empty_tables(spark, corpus):
    none = corpus.limit(0)
    made = [bpe.encode_texts(none), repeats.without_repeats(none), simhash.near_duplicates(none),
            markov.score_texts(none, F.lit(True)), mixing.mixed(none), urls.filter_urls(none, urls.DOMAIN_RULES, url="text"),
            licenses.find_licenses(none, licenses.PHRASES, licenses.NOTICES),
            divergence.describe_divergence(none, divergence.language_references(none)),
            quality.score_quality(none, none.select("doc_id", F.lit(1).alias("quality"))),
            vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))]
    assert [df.count() for df in made] == [0] * len(made)


def test_extra_columns_do_not_clash(corpus):
    n = corpus.count()
    labels = corpus.select("doc_id", (F.length("text") > 300).cast("int").alias("quality"), "words")
    made = [quality.score_quality(corpus, labels), licenses.find_licenses(corpus, licenses.PHRASES, licenses.NOTICES),
            repeats.without_repeats(corpus), divergence.describe_divergence(corpus, divergence.language_references(corpus)),
            urls.filter_urls(corpus, urls.DOMAIN_RULES, url="text"), bpe.encode_texts(corpus)]
    for df in made:
        assert df.count() == n and len(df.columns) == len({c.lower() for c in df.columns})


def test_extra_columns_keep_their_values(corpus):
    named = ["words", "Symbols", "length", "entropy", "blocks", "shards", "target", "size", "time", "passes"]
    docs = corpus.drop("words").withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in named})
    labels = corpus.select("doc_id", (F.length("text") > 300).cast("int").alias("quality"))
    kept = lambda df: rows(df.select("doc_id", *named))
    assert kept(quality.score_quality(docs, labels)) == kept(docs)
    assert kept(urls.filter_urls(docs, urls.DOMAIN_RULES, url="text")) == kept(docs)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and set(kept(mix)) <= set(kept(docs))
