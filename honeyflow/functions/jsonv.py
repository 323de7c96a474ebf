"""JSON field access on VARIANT columns.

Log lines and bus messages are parsed once with ``try_parse_json`` into a
VARIANT.  Unlike ``from_json`` with a fixed schema, a variant keeps the JSON
type of every value, so a job can tell an absent key from an explicit null and
a JSON integer from a numeric string, which the parsers depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number grammar, used to accept numeric strings as numbers.
NUMBER_RE = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# ISO-8601 date-time text: optional time, fraction and zone.
ISO_TS_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
             r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?\z")


def parse_object(text: Column) -> Column:
    """Parse stripped text as one JSON object; null for anything else.

    ``try_parse_json`` stops after the first value.  The text is therefore
    parsed as the first element of an array whose second is the text's own
    hash: only if one whole object comes before it do exactly these two follow.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = lambda p: ((F.try_variant_get(p, "$[1]", "bigint") == mark)
                       & F.try_variant_get(p, "$[2]", "variant").isNull())
    parsed = F.transform(F.array(pair), lambda p: F.when(alone(p), F.try_variant_get(p, "$[0]", "variant")))
    return F.when(text.startswith("{") & text.endswith("}"), F.get(parsed, F.lit(0)))


def path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def jtype(x: Column) -> Column:
    """Spark's name for a variant value's type: STRING, BIGINT, DECIMAL(p,s), VOID, OBJECT<...>."""
    return F.schema_of_variant(x)


def as_string(x: Column) -> Column:
    """A value as text: strings unquoted, numbers and booleans as JSON text, nested as JSON."""
    return F.try_variant_get(x, "$", "string")


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is UTC. Null if unparsable."""
    return F.when(text.rlike(ISO_TS_RE), text.try_cast("timestamp"))


def epoch_seconds_to_ts(d: Column) -> Column:
    return F.timestamp_micros((d * F.lit(1000000)).try_cast("bigint"))


def object_entries(v: Column) -> Column:
    """The top-level fields of an object as map<string, variant>."""
    return F.try_variant_get(v, "$", "map<string,variant>")


class Fields:
    """Staged access to many top-level fields of a parsed object.

    ``extract`` adds, for every name, the raw value (``<p>f_<i>``), its type
    (``<p>t_<i>``) and its scalar text (``<p>s_<i>``) as real columns in two
    projections.  Typed expressions then refer to those columns instead of
    repeating ``variant_get`` calls, which keeps generated code small and
    evaluates each lookup once per row.
    """

    def __init__(self, names: list[str], prefix: str = "_j", typed: list[str] | None = None):
        self.names = list(dict.fromkeys(names))
        self.prefix = prefix
        # Fields whose JSON type is staged as a column; others derive it on use.
        self.typed = set(self.names if typed is None else typed)

    def _col(self, kind: str, name: str) -> str:
        return f"{self.prefix}{kind}_{self.names.index(name)}"

    def extract(self, df, v: Column, paths: dict[str, str] | None = None):
        paths = paths or {}
        first = df.select("*", *[
            F.try_variant_get(v, paths.get(n, path(n)), "variant").alias(self._col("f", n))
            for n in self.names])
        types = [jtype(F.col(self._col("f", n))).alias(self._col("t", n))
                 for n in self.names if n in self.typed]
        texts = [as_string(F.col(self._col("f", n))).alias(self._col("s", n)) for n in self.names]
        return first.select("*", *types, *texts)

    def drop(self, df):
        return df.drop(*[c for c in df.columns if c.startswith(self.prefix)])

    def __getitem__(self, name: str) -> "Field":
        f = F.col(self._col("f", name))
        t = F.col(self._col("t", name)) if name in self.typed else jtype(f)
        return Field(f, t, F.col(self._col("s", name)))


class Field:
    """Typed views of one extracted field; see ``Fields``."""

    def __init__(self, f: Column, t: Column, s: Column):
        self.f, self.t, self.s = f, t, s

    @property
    def absent(self) -> Column:
        return self.f.isNull()

    @property
    def null_or_absent(self) -> Column:
        return self.f.isNull() | F.coalesce(self.t == "VOID", F.lit(False))

    @property
    def given(self) -> Column:
        return ~self.null_or_absent

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.t == "STRING", F.lit(False))

    @property
    def is_numeric(self) -> Column:
        return F.coalesce(self.t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                          | self.t.startswith("DECIMAL"), F.lit(False))

    @property
    def is_bool(self) -> Column:
        return F.coalesce(self.t == "BOOLEAN", F.lit(False))

    @property
    def is_object(self) -> Column:
        return F.coalesce(self.t.startswith("OBJECT"), F.lit(False))

    @property
    def is_array(self) -> Column:
        return F.coalesce(self.t.startswith("ARRAY"), F.lit(False))

    @property
    def text(self) -> Column:
        """Strings only (JSON null and non-strings give null)."""
        return F.when(self.is_string, self.s)

    @property
    def scalar_text(self) -> Column:
        """The value as text: strings unquoted, numbers and booleans as JSON text,
        nested values as JSON; null when absent or JSON null."""
        return self.s

    @property
    def json_int(self) -> Column:
        return F.when(self.t == "BIGINT", F.try_variant_get(self.f, "$", "int"))

    @property
    def decimal(self) -> Column:
        """JSON numbers and strings holding a JSON number, as decimal(38,18), for whole numbers and times.

        A number's text and a numeric string's text both follow the JSON
        number grammar; booleans, objects and other strings do not.
        """
        return F.when(self.s.rlike(NUMBER_RE), self.s.try_cast("decimal(38,18)"))

    @property
    def double(self) -> Column:
        """The same numbers as doubles, not rounded."""
        return F.when(self.s.rlike(NUMBER_RE), self.s.try_cast("double"))

    def whole(self, target: str = "bigint") -> Column:
        d = self.decimal
        return F.when(d == F.floor(d), d.try_cast(target))
