"""A quality classifier that stays readable: a sparse ensemble of rules on text statistics.

Shallow trees are grown on the statistics of labelled documents, every path in
them becomes a conjunctive rule, and a logistic regression with an L1 penalty
keeps the few rules that carry weight.  The result is one column expression.
"""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import with_text_columns
from honeyflow.llm.trees import bounded_sample, read_tree, tree_paths
from honeyflow.sources.tables import load

# The underscores keep these columns apart from those that documents have.
STATISTICS = ["__words", "__word_length", "__distinct_words", "__repeated_next", "__upper_letters", "__symbols",
              "__digits", "__ends", "__lines_repeated", "__lone_symbols"]
SYMBOLS = b"#*$%&|<>=+~^_{}[]\\/@!"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LABELLED_ROWS = 20_000  # labelled documents a classifier is fitted on, at most


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and the ``STATISTICS`` of each whole text; all 0 for a null or blank text."""
    def compute(texts: list[bytes]) -> list[np.ndarray]:
        rows = np.zeros((len(texts), len(STATISTICS)))
        for i, whole in enumerate(texts):
            words = whole.split()
            if not words:
                continue
            n, size = len(words), len(whole)
            lines = whole.split(b"\n")
            without = lambda drop: (size - len(whole.translate(None, drop))) / size
            rows[i] = (n, sum(map(len, words)) / n, len(set(words)) / n,
                       sum(map(operator.eq, words, words[1:])) / n, without(UPPER), without(SYMBOLS),
                       without(b"0123456789"), (whole.count(b".") + whole.count(b"?")) / n,
                       1 - len(set(lines)) / len(lines), sum(map(words.count, (b"|", b"-", b"*"))) / n)
        return list(rows.T)

    return with_text_columns(docs, text, keep, T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]),
                             compute)


def fit_quality_rules(labelled: DataFrame, label: str = "quality", key: str = "doc_id", trees: int = 12,
                      depth: int = 3, penalty: float = 0.002, most: int = LABELLED_ROWS, seed: int = 11) -> Column:
    """A column over ``STATISTICS``: the probability that a document is labelled 1.

    ``labelled`` holds the statistics and the label; at most ``most`` rows are
    used, chosen by a hash of ``key``.  If only one label occurs the column is
    that label; without any labelled row it is 1, which keeps every document.
    """
    rows = bounded_sample(labelled.where(F.col(label).isNotNull()), key, most).select(
        F.col(label).cast("double").alias("label"), *STATISTICS).persist()
    try:
        found = [r[0] for r in rows.select("label").distinct().collect()]
        if len(found) < 2:
            return F.lit(found[0] if found else 1.0)
        points = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(points)
        paths = sorted({p for tree in forest.trees for p in tree_paths(read_tree(tree.toDebugString))})
        if not paths:
            return F.lit(1.0)
        rules = [_rule(path).cast("double") for path in paths]
        points = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(
            rows.select("label", *[rule.alias(f"rule{i}") for i, rule in enumerate(rules)]))
        model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(points)
    finally:
        rows.unpersist()
    weighted = [float(w) * rule for w, rule in zip(model.coefficients.toArray(), rules) if abs(w) > 1e-9]
    return 1 / (1 + F.exp(-reduce(operator.add, weighted, F.lit(float(model.intercept)))))


def _rule(path: tuple) -> Column:
    tests = [F.col(STATISTICS[f]) <= t if low else F.col(STATISTICS[f]) > t for f, low, t in path]
    return reduce(operator.and_, tests)


def score_quality(docs: DataFrame, labels: DataFrame, training: Column | None = None, text: str = "text",
                  keep: list[str] | None = None, judged: DataFrame | None = None) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document, learned from ``labels(doc_id, quality)``.

    ``training`` limits the label rows that may be learned from.  ``judged``
    holds the labelled documents if they are not among ``docs``.  Documents
    without text are scored by the statistics of an empty text.  Repeated rows
    stay, and null labels or ids teach nothing.  All other columns come out
    unchanged; only an existing ``quality_score`` is replaced.
    """
    chosen = bounded_sample(labels.where(F.col("quality").isNotNull() & (F.lit(True) if training is None else training))
                            .select("doc_id", "quality"), "doc_id", LABELLED_ROWS)
    examples = (docs if judged is None else judged).select("doc_id", text).join(F.broadcast(chosen), "doc_id")
    score = fit_quality_rules(text_statistics(examples, ["doc_id", "quality"], text))
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() != "quality_score"]
    return text_statistics(docs, names, text).select(*[F.col(f"`{c}`") for c in names], score.alias("quality_score"))


def held_out(key: Column) -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, load(spark, data_dir, "labels"), ~held_out(F.col("doc_id")), keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
