"""DataFrame helpers that shape the physical plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Keep later filters from re-evaluating ``df``'s computed columns.

    Spark pushes a filter on a derived column below the projection that
    computes it, substituting the whole expression; for JSON parsing and
    validation that means doing the work twice and can overflow generated
    code.  Re-emitting the row through ``inline`` makes the columns outputs of
    a generator, which filters cannot be pushed beneath.  It stays inside
    whole-stage codegen and adds no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
