"""Byte-pair encoding of whole texts, exact to the merge order, and decoding.

The vocabulary file is a word-level BPE in the ``tokenizers`` JSON layout with
an end-of-word suffix.  A word is encoded by dynamic programming over its
prefixes: an Aho-Corasick automaton, which carries the suffix links of all
tokens, reports the tokens that end at each position, and a token is the last
one of that prefix if the merges could leave it next to the last token of the
prefix before it.  Exactly one token passes, so following the stored tokens
back from the end gives the ids that applying the merges in order would give.
"""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import with_text_columns
from honeyflow.sources.tables import load

VOCABULARY = "word_bpe_49k.json"
WORDS_HELD = 400_000  # encoded words a worker remembers
END = "\n"  # stands for the end of a word; no byte is written with it

# How the vocabulary splits normalized text, for ASCII texts and for all others.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
ASCII_WORDS = re.compile(CONTRACTIONS + r"|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORDS = regex.compile(CONTRACTIONS + r"|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        suffix = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.names = {i: token for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.names |= {i: token for token, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") \
            if self.special else None
        self.rank = [-1] * (max(self.names) + 1)  # when a token is merged; -1: a single symbol
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = self.rank[whole] = rank
            self.parts[whole] = pair
        self.fits: dict[tuple[int, int], bool] = {}
        self.known_ids: dict[str, bytes] = {}
        self.known_text: dict[str, str] = {}
        self.letters = {b: c for b, c in byte_letters().items()}
        self.tokens = ahocorasick.Automaton()
        reachable: dict[int, bool] = {}
        for token, i in sorted(vocab.items(), key=lambda x: self.rank[x[1]]):
            left, right = self.parts.get(i, (None, None))
            reachable[i] = left is None or (reachable[left] and reachable[right]
                                            and self.stay_apart(left, right, self.rank[i]))
            if reachable[i]:
                written = token.removesuffix(suffix) + END if token.endswith(suffix) else token
                self.tokens.add_word(written, (i, len(written)))
        self.tokens.make_automaton()

    def stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge earlier than ``before`` joins symbols across the border.

        Undoes the later of the two tokens' merges step by step; each step shows
        the pair that met at the border until then, and a merge of that pair
        which comes earlier would have been applied.  Equal merges apply from
        left to right.
        """
        while True:
            merge = self.merges.get((left, right))
            if merge is not None and merge < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        written = "".join(map(self.letters.__getitem__, word.encode())) + END
        last: list[tuple[int, int] | None] = [None] * (len(written) + 1)
        for at, (token, length) in self.tokens.iter(written):
            if last[at + 1] is not None:
                continue
            start = at + 1 - length
            if start:
                if last[start] is None:
                    continue
                pair = (last[start][0], token)
                fits = self.fits.get(pair)
                if fits is None:
                    if len(self.fits) > WORDS_HELD:
                        self.fits.clear()
                    fits = self.fits[pair] = self.stay_apart(*pair)
                if not fits:
                    continue
            last[at + 1] = (token, start)
        ids, at = [], len(written)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids as packed 32-bit integers, and the decoded text."""
        if self.split_special is None or "<|" not in text:
            return self._plain(text)
        made = [(np.int32(self.special[part]).tobytes(), part) if i % 2 else self._plain(part)
                for i, part in enumerate(self.split_special.split(text)) if part]
        return b"".join(x[0] for x in made), " ".join(x[1] for x in made if x[0])

    def _plain(self, text: str) -> tuple[bytes, str]:
        if text.isascii():
            words = ASCII_WORDS.findall(text.lower())
        else:  # one character at a time: a final sigma gets no form of its own
            words = WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        if len(self.known_ids) > WORDS_HELD:
            self.known_ids.clear()
            self.known_text.clear()
        for word in set(words).difference(self.known_ids):
            ids = self.encode_word(word)
            self.known_text[word] = " ".join(map(self.names.__getitem__, ids))
            self.known_ids[word] = array("i", ids).tobytes()
        return (b"".join(map(self.known_ids.__getitem__, words)),
                " ".join(map(self.known_text.__getitem__, words)))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per worker."""
    return WordEncoder(path)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded_text``, what the ids decode to, to each document.

    ``vocabulary`` is the path of the vocabulary file on every worker, by
    default the one in the folder that ``TOKENIZER_DIR`` names.  Decoding joins
    the vocabulary's own spelling of the tokens with spaces, as this vocabulary
    defines no decoder.  A null or empty text has no ids and decodes to an
    empty text; repeated rows stay; existing columns of these names are replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def compute(texts: list[bytes]) -> list:
        tool = encoder(path)
        ids, decoded = zip(*[tool.encode(t.decode("utf-8", "replace")) for t in texts])
        ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(decoded, pa.string())]

    fields = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded_text", T.StringType())])
    return with_text_columns(docs, text, docs.columns if keep is None else keep, fields, compute,
                             piece=1 << 20)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and the digests of its ids and decoded text."""
    encoded = encode_texts(load(spark, data_dir, "documents"), keep=["doc_id"])
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
