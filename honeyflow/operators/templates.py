"""Message patterns of logs, learned from which words take turns at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.session import written

VARIABLE = "<*>"


def message_templates(records: DataFrame, choices: int = 10, rare: float = 0.001) -> DataFrame:
    """Add ``template``, ``template_count`` and ``first_seen`` to records with ``message`` and ``time``.

    A word varies if it has a digit, if over ``choices`` different words occur
    between the same two neighbours at this place in messages of this length, or
    if it stands there in less than a share ``rare`` of the records.  Messages that are equal but for their digits
    are one shape.  All learning works on the distinct shapes, which are far fewer
    than the records.  A blank message has an empty template.
    """
    words = F.array_remove(F.split("message", r"(?U)\s+"), "")
    rows = records.withColumn("__words", words).withColumn(
        "__shape", F.regexp_replace(F.array_join("__words", " "), r"\p{Nd}+", "0"))
    shapes = written(rows.groupBy("__shape").agg(F.count("*").alias("records"), F.min("time").alias("first")), "message-shapes")
    total = shapes.agg(F.sum("records")).first()[0] or 0

    split = F.split("__shape", " ")
    places = shapes.select("__shape", "records", F.size(split).alias("length"), F.posexplode(split).alias("place", "word"), split.alias("s")) \
        .select("__shape", "records", "length", "place", "word", *[
            F.coalesce(F.get("s", F.col("place") + step), F.lit("")).alias(side) for side, step in (("before", -1), ("after", 1))])
    slot = ["length", "place", "before", "after"]
    slots = places.select(*slot, "word").distinct().groupBy(*slot).agg(F.count("*").alias("choices"))
    usual = places.groupBy("length", "place", "word").agg(F.sum("records").alias("usual"))
    fixed = ~F.col("word").rlike(r"\p{Nd}") & (F.col("choices") <= choices) & (F.col("usual") >= rare * total)
    learned = places.join(slots, slot).join(usual, ["length", "place", "word"]).groupBy("__shape").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", F.when(fixed | (F.col("word") == ""), F.col("word")).otherwise(VARIABLE).alias("word")))),
                                 lambda w: w["word"]), " ").alias("template"))
    named = written(shapes.join(learned, "__shape"), "shape-templates")
    totals = named.groupBy("template").agg(F.sum("records").alias("template_count"), F.min("first").alias("first_seen"))
    return rows.join(named.select("__shape", "template").join(totals, "template"), "__shape").select(
        *[F.col(f"`{c}`") for c in records.columns], "template", "template_count", "first_seen")
