"""URL filtering: host and path rules, and boosted trees for what no rule decides.

The trees learn from labelled urls how unwanted ones are written.  Where no list
of labelled urls is at hand, the words that unwanted sites name themselves by
label those hosts that have them; the trees see no words, so they also judge hosts
that use others.  Everything is a DataFrame expression.  The trees are trained by
Spark ML and scored as a column.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.llm.trees import bounded_sample, read_tree, tree_column
from honeyflow.sources.tables import load

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What the rules decide, by host and path prefix.
DOMAIN_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Words by which gambling, pharmacy, adult, advertising and spam hosts name themselves.
UNWANTED_WORDS = ["casino", "poker", "slots", "jackpot", "betting", "bets", "pills", "viagra", "pharmacy", "porn", "xxx",
                  "adult", "sex", "escort", "ads", "adserver", "banner", "tracker", "spam", "warez", "payday", "loans"]

FEATURES = ["length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy",
            "parameters", "hyphens", "suffix_length", "suffix_share"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path from its first slash up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's."""
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        tests.append(F.when(((host == domain) | host.endswith("." + domain))
                            & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def unwanted_host(url: Column) -> Column:
    """Label 1 for a host with an unwanted word between its dots and hyphens, 0 for any other; null without a host."""
    host = host_of(url)
    return F.when(host != "", F.arrays_overlap(F.split(host, "[.-]"), F.array(*[F.lit(w) for w in UNWANTED_WORDS])).cast("int"))


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``__features``, a struct of the ``FEATURES``, which describe how a url is written.

    ``suffix_share`` is the share of all urls whose host ends in the same two
    labels.  A null url has the features of an empty one.
    """
    text = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    host, size = host_of(text), F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    features = {
        "length": size.cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_depth": F.regexp_count(host, F.lit("[.]")).cast("double"),
        "path_depth": F.regexp_count(path_of(text), F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(size, F.lit(1)),
        "entropy": F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                               lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c)))),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")).cast("double"),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "suffix_length": F.length(F.substring_index(host, ".", -1)).cast("double")}
    described = urls.withColumns({"__features": F.struct(*[c.alias(name) for name, c in features.items()]),
                                  "__suffix": F.substring_index(host, ".", -2)})
    suffixes = urls.select(F.substring_index(host, ".", -2).alias("__suffix")).groupBy("__suffix").count()
    total = max(urls.count(), 1)
    shares = suffixes.select("__suffix", (F.col("count") / total).alias("__share"))
    return described.join(shares, "__suffix").withColumn(
        "__features", F.col("__features").withField("suffix_share", F.col("__share"))).drop("__suffix", "__share")


def fit_url_trees(labelled: DataFrame, label: Column, trees: int = 20, depth: int = 3,
                  most: int = 20_000, key: str = "url", seed: int = 7) -> Column:
    """Boosted trees over ``__features``, as a column: the probability of label 1.

    Trains on at most ``most`` labelled rows, chosen by a hash of ``key``.
    Rows without a label are left out.  If only one label occurs there is
    nothing to tell apart, and the column is that label; without any, 0.
    """
    rows = bounded_sample(labelled.where(label.isNotNull()).select(
        F.col(f"`{key}`").alias("key"), label.cast("double").alias("label"), "__features.*"), "key", most).persist()
    try:
        found = [r[0] for r in rows.select("label").distinct().collect()]
        if len(found) < 2:
            return F.lit(found[0] if found else 0.0)
        points = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(points)
    finally:
        rows.unpersist()
    margin = F.lit(0.0)
    for weight, tree in zip(model.treeWeights, model.trees):
        margin = margin + weight * tree_column(read_tree(tree.toDebugString), [f"__features.{f}" for f in FEATURES])
    return 1 / (1 + F.exp(-2 * margin))


def filter_urls(urls: DataFrame, rules: dict[str, str], url: str = "url", label: Column | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to every url.

    The longest fitting rule decides.  Trees judge all other urls by how they are
    written: ``block_score`` of at least 0.5 blocks.  They learn from ``label``, a
    column of ``urls`` that is 1 for unwanted ones, 0 for others and null where
    nothing is known; by default, ``unwanted_host`` labels them.  Null urls and
    urls without ``://`` have an empty host and path and are judged by the
    trees.  Repeated rows stay; existing columns of the five names are replaced,
    and all others come out unchanged.
    """
    new = ["host", "path", "rule", "block_score", "verdict"]
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in new]
    address = F.col(f"`{url}`")
    rows = lexical_features(urls.withColumn("__label", unwanted_host(address) if label is None else label), url)
    score = fit_url_trees(rows, F.col("__label"), key=url)
    rows = rows.select(*kept, "__features", host_of(address).alias("host"), path_of(address).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("block_score", score)
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    return rows.select(*kept, "host", "path", "rule", "block_score",
                       F.coalesce(decided, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url under the domain rules."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, DOMAIN_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")
