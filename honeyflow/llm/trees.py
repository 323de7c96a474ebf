"""Small tree ensembles trained with Spark ML, as plain nodes and column expressions.

Scoring by a column expression keeps a model inside Spark's generated code and
lets its parts, such as single paths, be used on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """Rows with ``feature <= threshold`` go to ``low``, others to ``high``."""
    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def read_tree(description: str) -> Split | float:
    """The nodes of one tree from the text Spark ML describes it with."""
    lines = (line.strip() for line in description.splitlines())
    return _node(x for x in lines if x.startswith(("If", "Else", "Predict")))


def _node(lines: Iterator[str]) -> Split | float:
    line = next(lines)
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, threshold = re.search(r"feature (\d+) <= ([-\w.]+)", line).groups()
    low = _node(lines)
    next(lines)  # the matching "Else"
    return Split(int(feature), float(threshold), low, _node(lines))


def tree_column(node: Split | float, features: list[str]) -> Column:
    """The tree's prediction for a row."""
    if not isinstance(node, Split):
        return F.lit(node)
    return F.when(F.col(features[node.feature]) <= node.threshold,
                  tree_column(node.low, features)).otherwise(tree_column(node.high, features))


def tree_paths(node: Split | float, path: tuple = ()) -> Iterator[tuple]:
    """Every path from the root to an inner node or leaf, as ``(feature, is_low, threshold)`` steps."""
    if path:
        yield path
    if isinstance(node, Split):
        yield from tree_paths(node.low, (*path, (node.feature, True, node.threshold)))
        yield from tree_paths(node.high, (*path, (node.feature, False, node.threshold)))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``key`` so that reruns agree."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
