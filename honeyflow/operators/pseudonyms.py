"""Pseudonyms for IPv4 addresses that keep the network structure.

Each bit of an address is flipped or kept by a keyed hash of the bits before it.
So two addresses share as many leading bits as their pseudonyms do, no table of
addresses is needed, and every task gives an address the same pseudonym.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.ip import IPV4_PATTERN, IPV6_RE

ADDRESSES_HELD = 200_000  # pseudonyms that a task remembers


def pseudonymizer(key: bytes):
    """A function from dotted IPv4 text to that of its pseudonym under ``key`` (at most 64 bytes)."""
    @lru_cache(ADDRESSES_HELD)
    def flips(length: int, prefix: int) -> int:
        return blake2b(bytes([length]) + prefix.to_bytes(4, "big"), digest_size=1, key=key).digest()[0] & 1

    @lru_cache(ADDRESSES_HELD)
    def pseudonym(address: str) -> str:
        value = int.from_bytes(map(int, address.split(".")), "big")
        mask = 0
        for length in range(32):
            mask = mask << 1 | flips(length, value >> 32 - length)
        return ".".join(map(str, (value ^ mask).to_bytes(4, "big")))

    return pseudonym


def hide_addresses(df: DataFrame, key: bytes, addresses: list[str], text: str) -> DataFrame:
    """Replace the addresses in the columns ``addresses`` and in the free ``text`` of the same row.

    IPv4 addresses become pseudonyms.  In ``text`` they count if no digit stands
    directly before or after.  An IPv6 address in one of the columns becomes ``::``,
    there and in the text.  All other text and nulls stay.
    """
    ipv6 = lambda c: F.coalesce(F.col(c).rlike(IPV6_RE), F.lit(False))
    named = F.array_sort(F.array(*[F.when(ipv6(c), F.col(c)).otherwise("") for c in addresses]),
                         lambda a, b: F.length(b) - F.length(a))  # the longest first, as it may hold another
    shown: Column = F.col(text)
    for i in range(len(addresses)):
        shown = F.replace(shown, named[i], F.lit("::"))

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        pseudonym, found = pseudonymizer(key), re.compile(f"(?<![0-9]){IPV4_PATTERN}(?![0-9])")
        return texts.map(lambda t: found.sub(lambda m: pseudonym(m[0]), t), na_action="ignore")

    return df.withColumns({text: hide(shown), **{c: F.when(ipv6(c), "::").otherwise(hide(F.col(c))) for c in addresses}})
