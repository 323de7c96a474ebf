"""IP address validation and IPv4 arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Dotted quad, each octet 0-255 without leading zeros.
IPV4_PATTERN = f"{_OCTET}(\\.{_OCTET}){{3}}"
IPV4_RE = f"^{IPV4_PATTERN}\\z"
# IPv4 CIDR: a dotted quad and a prefix length 0-32, no spaces around.
CIDR4_RE = f"^{IPV4_PATTERN}/(3[0-2]|[12]?[0-9])\\z"

_H = "[0-9A-Fa-f]{1,4}"
# IPv6 in its standard text forms, including an embedded IPv4 tail.
IPV6_RE = (
    "^("
    f"({_H}:){{7}}{_H}"
    f"|({_H}:){{1,7}}:"
    f"|({_H}:){{1,6}}:{_H}"
    f"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    f"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    f"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    f"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    f"|{_H}:(:{_H}){{1,6}}"
    f"|:((:{_H}){{1,7}}|:)"
    f"|({_H}:){{6}}{IPV4_PATTERN}"
    f"|::({_H}:){{0,5}}{IPV4_PATTERN}"
    + "".join(f"|({_H}:){{{n}}}:({_H}:){{0,{5 - n}}}{IPV4_PATTERN}" for n in range(1, 6)) +
    ")\\z"
)


def is_ipv4(addr: Column) -> Column:
    """True for a strict dotted-quad IPv4 address; false for anything else or null."""
    return F.coalesce(addr.rlike(IPV4_RE), F.lit(False))


def is_ip(addr: Column) -> Column:
    """True for a valid IPv4 or IPv6 address."""
    return F.coalesce(addr.rlike(IPV4_RE) | addr.rlike(IPV6_RE), F.lit(False))


def ipv4_to_long(addr: Column) -> Column:
    """The IPv4 address as an unsigned 32-bit number in a bigint; null if invalid."""
    parts = F.split(addr, "\\.")
    value = (
        parts.getItem(0).cast("bigint") * F.lit(16777216)
        + parts.getItem(1).cast("bigint") * F.lit(65536)
        + parts.getItem(2).cast("bigint") * F.lit(256)
        + parts.getItem(3).cast("bigint")
    )
    return F.when(is_ipv4(addr), value)


def cidr_bounds(cidr: Column) -> tuple[Column, Column, Column]:
    """(low, high, prefix) of a valid IPv4 CIDR; host bits may be set. Nulls if invalid."""
    valid = F.coalesce(cidr.rlike(CIDR4_RE), F.lit(False))
    prefix = F.split(cidr, "/").getItem(1).cast("int")
    base = ipv4_to_long(F.split(cidr, "/").getItem(0))
    size = F.pow(F.lit(2.0), F.lit(32) - prefix).cast("bigint")
    low = base - F.pmod(base, size)
    return (F.when(valid, low), F.when(valid, low + size - 1), F.when(valid, prefix))


def in_private_agent_ranges(addr: Column) -> Column:
    """True when a valid IPv4 address lies in 10.0.0.0/8 or 192.168.0.0/16."""
    n = ipv4_to_long(addr)
    return F.coalesce(
        n.between(167772160, 184549375) | n.between(3232235520, 3232301055),
        F.lit(False))
