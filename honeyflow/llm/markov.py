"""Language-model scores from a hidden Markov model with exact word counts.

Each word belongs to a class: the most frequent words have one each, all
others share classes by their last letters.  A hidden Markov model describes
the sequence of classes, and the word counts of all training texts say how
likely a word is within its class.  Baum-Welch training adds up expected
counts over all partitions; the scaled forward recursion then gives the exact
likelihood of each text.

The model's tables have a fixed size.  The word counts grow with the corpus:
those of the most frequent words go to every task, and the rarer words of the
texts meet theirs in a join.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import pieces, with_text_columns, word_counts
from honeyflow.session import written
from honeyflow.sources.tables import load

FREQUENT = 200_000  # words whose counts every task holds
OWN_CLASSES = 1000  # words that are a class of their own
SHARED_CLASSES = 64
SMOOTHING = 0.1
CLASSES_HELD = 500_000  # words whose class a task remembers
SEQUENCE_BYTES = 6 << 20  # class sequences worked on at once


@dataclass
class WordModel:
    """Counts of the frequent words, and the classes of all words."""
    tokens: int
    distinct: int
    counts: dict[bytes, int]
    own: dict[bytes, int]
    class_tokens: np.ndarray  # training tokens of each class
    class_weight: np.ndarray  # the same, smoothed like the word counts

    def class_of(self, word: bytes) -> int:
        found = self.own.get(word)
        return zlib.crc32(word[-3:]) % SHARED_CLASSES if found is None else found


@dataclass
class StateModel:
    """Probabilities of the first state, of moving between states and of each class in a state."""
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def fit_words(counts: DataFrame) -> WordModel:
    """The bounded part of a word model from ``(word, n)`` counts of any number of words."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    most = written(counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n"), "frequent-words")
    frequent = {bytes(w): n for w, n in sorted(most.collect(), key=lambda r: (-r["n"], r["word"]))}
    own = {word: SHARED_CLASSES + i for i, word in enumerate(list(frequent)[:OWN_CLASSES])}
    sums = np.zeros((2, SHARED_CLASSES + len(own)))
    ending = F.crc32(F.substring("word", -3, 3)) % SHARED_CLASSES
    for group, n, words in counts.groupBy(ending.cast("int")).agg(F.sum("n"), F.count("*")).collect():
        sums[:, group] = n, words
    for word, at in own.items():
        sums[:, zlib.crc32(word[-3:]) % SHARED_CLASSES] -= frequent[word], 1
        sums[:, at] = frequent[word], 1
    sums[1, :SHARED_CLASSES] += 1  # a word that training has not seen
    return WordModel(tokens, distinct, frequent, own, sums[0], sums[0] + SMOOTHING * sums[1])


def encode_classes(docs: DataFrame, words: WordModel, text: str, keep: list[str]) -> DataFrame:
    """Each text as its sequence of classes, what its frequent words add to its score, and its rare words."""
    log_weight = np.log10(words.class_weight)
    log_count = {w: math.log10(n + SMOOTHING) for w, n in words.counts.items()}

    classes = dict(words.own)

    def compute(texts: list[bytes]) -> list:
        if len(classes) > CLASSES_HELD:
            classes.clear()
            classes.update(words.own)
        sequences, rows, rare_words, rare_counts, ends = [], [], [], [], [0]
        for whole in texts:
            tokens = whole.lower().split()
            tokens.append(b"")
            distinct = set(tokens)
            for word in distinct.difference(classes):
                classes[word] = words.class_of(word)
            sequence = np.fromiter(map(classes.__getitem__, tokens), np.uint16, len(tokens))
            rare = distinct.difference(log_count)
            tally = Counter(filter(rare.__contains__, tokens)) if rare else {}
            rare_words += tally.keys()
            rare_counts += tally.values()
            ends.append(len(rare_words))
            sequences.append(sequence.tobytes())
            rows.append((len(tokens), len(tokens) - sum(tally.values()),
                         math.fsum(map(log_count.get, tokens, repeat(0.0))), -float(log_weight[sequence].sum())))
        n_tokens, known, frequent_log, class_log = zip(*rows)
        ends = pa.array(ends, pa.int32())
        return [pa.array(sequences, pa.binary()), n_tokens, known, frequent_log, class_log,
                pa.ListArray.from_arrays(ends, pa.array(rare_words, pa.binary())),
                pa.ListArray.from_arrays(ends, pa.array(rare_counts, pa.int64()))]

    fields = T._parse_datatype_string(
        "classes binary, n_tokens bigint, frequent_tokens bigint, frequent_log double, class_log double, "
        "rare_words array<binary>, rare_counts array<bigint>")
    return with_text_columns(docs, text, keep, fields, compute)


class Batch:
    """Class sequences side by side, longest first, so that each step works on those still running."""

    def __init__(self, sequences: list[bytes]):
        sizes = np.array([len(s) // 2 for s in sequences])
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.begin = (np.cumsum(sizes) - sizes)[self.order]
        self.flat = np.frombuffer(b"".join(sequences), np.uint16)
        self.steps = int(self.sizes[0]) if len(sizes) else 0
        self.running = np.searchsorted(-self.sizes, -np.arange(self.steps), side="left")

    def forward(self, model: StateModel, keep: bool = False) -> tuple[np.ndarray, list, list]:
        """Natural log likelihood of each sequence; with ``keep`` also the scaled states of each step."""
        emits = np.ascontiguousarray(model.emits.T)
        likelihood, state, states, scales = np.zeros(len(self.sizes)), None, [], []
        for t in range(self.steps):
            n = self.running[t]
            seen = emits[self.flat[self.begin[:n] + t]]
            state = seen * (model.start if t == 0 else state[:n] @ model.moves)
            scale = state.sum(axis=1)
            state /= scale[:, None]
            likelihood[:n] += np.log(scale)
            if keep:
                states.append(state.astype(np.float32))
                scales.append(scale)
        return likelihood, states, scales

    def expected(self, model: StateModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves and emissions (the E step)."""
        k = len(model.start)
        emits = np.ascontiguousarray(model.emits.T)
        _, states, scales = self.forward(model, keep=True)
        moves, weights = np.zeros((k, k)), np.zeros((len(self.flat), k), np.float32)
        later = None
        for t in range(self.steps - 1, -1, -1):
            n = self.running[t]
            back = np.ones((n, k))
            if later is not None:
                m = len(later)
                back[:m] = later @ model.moves.T
                moves += states[t][:m].T @ later
            at = self.begin[:n] + t
            weights[at] = share = states[t] * back
            later = emits[self.flat[at]] * back / scales[t][:, None]
            states[t] = None if t else states[t]
        emitted = np.stack([np.bincount(self.flat, weights[:, i], model.emits.shape[1]) for i in range(k)])
        return share.sum(axis=0), moves * model.moves, emitted


def fit_states(sequences: DataFrame, words: WordModel, states: int, iterations: int, seed: int) -> StateModel:
    """Baum-Welch over the ``classes`` column: each task adds up its counts, Spark adds up the tasks'."""
    random = np.random.default_rng(seed)
    size = len(words.class_tokens)
    share = (words.class_tokens + 1) / (words.class_tokens + 1).sum()
    scaled = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = StateModel(np.full(states, 1 / states), scaled(random.uniform(0.5, 1.5, (states, states))),
                       scaled(share * random.uniform(0.2, 1.8, (states, size))))
    for _ in range(iterations):
        def run(batches: Iterator[pa.RecordBatch], model: StateModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + states * size)
            for part in pieces(batches, SEQUENCE_BYTES):
                total += np.concatenate([x.ravel() for x in Batch(part.column(0).to_pylist()).expected(model)])
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "expected"])

        total = np.zeros(states + states * states + states * size)
        for cell, value in (sequences.select("classes").mapInArrow(run, "cell bigint, expected double")
                            .groupBy("cell").agg(F.sum("expected")).collect()):
            total[cell] = value
        start, moves, emits = np.split(total, [states, states + states * states])
        model = StateModel(scaled(start + 0.01), scaled(moves.reshape(states, states) + 0.01),
                           scaled(emits.reshape(states, size) + 0.01))
    return model


def score_texts(docs: DataFrame, training: Column, text: str = "text", keep: list[str] | None = None,
                states: int = 4, iterations: int = 3, seed: int = 5) -> DataFrame:
    """Add log10 probabilities under a word model and a hidden Markov model to every document.

    Both learn from the documents for which ``training`` holds.  New columns:
    ``n_tokens`` (words, and one end for each text), ``n_known`` (tokens that
    training has seen), ``train_tokens``, ``word_score`` (each token on its
    own) and ``model_score``.  Null and blank texts are a lone end.  Without
    any training text all tokens are unknown.  Repeated rows stay; existing
    columns of these names are replaced.
    """
    new = ["n_tokens", "n_known", "train_tokens", "word_score", "model_score"]
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    docs = docs.withColumn("__training", F.coalesce(training, F.lit(False)))
    counts = written(word_counts(docs.where("__training"), text, end=True).select("word", "n"), "word-counts")
    words = fit_words(counts)
    coded = written(encode_classes(docs.withColumn("__row", F.monotonically_increasing_id()), words, text,
                                   [*names, "__row", "__training"]), "class-sequences")
    model = fit_states(coded.where("__training"), words, states, iterations, seed)

    passed = [*names, "__row", "n_tokens", "frequent_tokens", "frequent_log", "class_log"]
    narrow = coded.select(*[F.col(f"`{c}`") for c in passed], "classes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, SEQUENCE_BYTES):
            batch = Batch(part.column(len(passed)).to_pylist())
            likelihood = np.empty(len(batch.order))
            likelihood[batch.order] = batch.forward(model)[0] / math.log(10)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(likelihood)], [*passed, "state_log"])

    scored = narrow.mapInArrow(run, T.StructType([*narrow.schema.fields[:-1], T.StructField("state_log", T.DoubleType())]))
    rare = coded.select("__row", F.explode(F.arrays_zip("rare_words", "rare_counts")).alias("rare")).select(
        "__row", F.col("rare.rare_words").alias("word"), F.col("rare.rare_counts").alias("times"))
    sums = rare.join(counts, "word", "left").groupBy("__row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_tokens"))
    found = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(sums, "__row", "left").select(
        *[F.col(f"`{c}`") for c in names], "n_tokens",
        (F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (found - F.col("n_tokens") * math.log10(words.tokens + SMOOTHING * (words.distinct + 1))).alias("word_score"),
        (found + F.col("class_log") + F.col("state_log")).alias("model_score"))


def modelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model scores of every document, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = load(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    return score_texts(docs, ~F.col("held_out"), keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"),
        F.col("model_score").alias("score"))
