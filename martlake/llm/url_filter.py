"""Verdicts on web addresses, with DataFrame functions only.

Rules name a host and the start of a path; they also hold for subdomains, and
the longest rule that fits decides.  Addresses without a rule are judged by
logistic regression on hashed character n-grams of host and path.  It learns
from a small table of labelled addresses, such as those that rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import written

ALLOW, BLOCK = "allow", "block"
HOST, PATH = r"://([^/?#]*)", r"://[^/?#]*([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GRAM = 3


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower
    case; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """The path of an address, without query and fragment; empty as ``host_of``."""
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of rule (its host and path) and verdict of the longest rule that
    fits; both NULL if none does.  Of equally long rules the last one wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Runs of ``GRAM`` characters of the host and of the path, kept apart."""
    def runs(side: str, text: Column) -> Column:
        characters = F.transform(F.array(F.split(F.concat(F.lit("^"), text, F.lit("$")), "")), lambda c: F.transform(
            c, lambda _, i: F.concat(F.lit(side), *(F.coalesce(F.get(c, i + k), F.lit("")) for k in range(GRAM)))))
        return characters[0]

    return F.concat(runs("host ", host), runs("path ", path))


def _features(urls: DataFrame, url: str, buckets: int) -> DataFrame:
    grams = urls.withColumn("grams", _grams(host_of(F.col(url)), path_of(F.col(url))))
    return HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def trained(labelled: DataFrame, max_rows: int = 4000, buckets: int = 1 << 14) -> LogisticRegressionModel | None:
    """Fit on at most ``max_rows`` different addresses of ``labelled`` (url,
    verdict), chosen by a hash.  None if there are none."""
    chosen = written(labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy("url").agg(F.max("verdict").alias("verdict"))
                     .orderBy(F.xxhash64("url"), "url").limit(max_rows), "labelled-addresses")
    if chosen.isEmpty():
        return None
    rows = _features(chosen, "url", buckets).withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    return LogisticRegression(maxIter=40, regParam=1e-3).fit(rows)


def judged(pages: DataFrame, rules: Sequence[Rule], model: LogisticRegressionModel | None) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``
    (page_id, url); repeated rows are judged alike.

    Addresses that no rule fits have the ``model``'s verdict, or are allowed
    without a model.  NULL and addresses without ``://`` have an empty host and
    path and are judged like any other.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "url")
    rows = rows.withColumn("found", deciding_rule(F.col("host"), F.col("path"), rules))
    learned = F.lit(ALLOW)
    if model is not None:
        rows = model.transform(_features(rows, "url", model.numFeatures))
        learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return rows.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"))


def labelled_by_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The addresses (column url) that rules decide, with their verdicts."""
    found = deciding_rule(host_of(F.col("url")), path_of(F.col("url")), rules)
    return urls.select("url", found["verdict"].alias("verdict")).filter("verdict IS NOT NULL")
