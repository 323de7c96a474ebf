"""Text column helpers: byte decoding, Python-style strip and printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts.  Spark's trim() removes only
# spaces by default, so strip() passes this explicit set to btrim().
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# A noncharacter that stands in for genuine U+FFFD while invalid bytes are dropped.
_SHIELD = "\U0010ffff"


def decode_utf8_lossy(raw: Column) -> Column:
    """Decode bytes as UTF-8 and drop invalid sequences, like ``errors='ignore'``.

    ``make_valid_utf8`` replaces each bad sequence by U+FFFD, which is then
    removed.  ``replace`` works on the raw UTF-8 bytes, so U+FFFD characters
    that were already in the input are shielded first and restored after.
    """
    text = F.replace(raw.cast("string"), F.lit("\ufffd"), F.lit(_SHIELD))
    cleaned = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return F.replace(cleaned, F.lit(_SHIELD), F.lit("\ufffd"))


def decode_utf8_strict(raw: Column) -> Column:
    """Decode bytes as UTF-8; null when the bytes are not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def py_strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``."""
    return F.btrim(text, F.lit(PY_WHITESPACE))


def py_str(text: Column) -> Column:
    """Text as Python prints it inside an f-string: null becomes ``None``."""
    return F.coalesce(text.cast("string"), F.lit("None"))


def iso_micros(ts: Column) -> Column:
    """``datetime.isoformat()`` of a UTC timestamp: microseconds only when non-zero."""
    return F.regexp_replace(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")
