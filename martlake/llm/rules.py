"""Quality rules kept as a ledger of failure bits, with SQL functions only.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit for each failed rule.  A policy is a named version of a set of
rules: applying one is a bitwise AND, and so is asking what a policy would
keep without one of its rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Rules in the order of their bits: what a failure is, from the measurements.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeats_itself": "100 * n_repeat_words > 20 * n_words",
    "too_many_symbols": "10 * n_symbols > word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeats_lines": "10 * n_dup_lines > 3 * n_lines",
}
#: Versions of the policy: the rules that each of them applies.
POLICIES: dict[str, list[str]] = {
    "base": ["too_few_words", "repeats_itself"],
    "v1": ["too_few_words", "repeats_itself", "too_many_symbols"],
    "v2": list(RULES),
}


def mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeat_words(words: Column) -> Column:
    """Words in runs of ``WINDOW`` words that the text has twice or more."""
    def hashed(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - WINDOW)
        return F.transform(places, lambda i: F.struct(
            F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))).alias("run"), i.alias("at")))

    def repeated(runs: Column) -> Column:
        same = F.filter(runs, lambda r, i: (F.get(runs, i - 1)["run"] == r["run"])
                        | (F.get(runs, i + 1)["run"] == r["run"]))
        return F.array_sort(F.transform(same, lambda r: r["at"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    def bind(value: Column, use) -> Column:
        return F.transform(F.array(value), use)[0]

    def count(runs: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(runs, lambda r: r["run"])))
        return F.when(distinct < F.size(runs), bind(F.array_sort(runs), lambda s: bind(repeated(s), covered))).otherwise(0)

    return F.when(F.size(words) > WINDOW, bind(words, lambda w: bind(hashed(w), count))).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id with the measurements that the rules need.

    A NULL text has no words and no lines.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", "text", F.filter(F.split("text", BLANK), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and its failures, one bit a rule."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(0) for i, fails in enumerate(RULES.values())]
    return measured(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(failures: Column, policy: str) -> Column:
    """Whether a document passes all rules of a policy."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For every rule of a policy: documents that fail it, and documents that
    the policy would keep without it.  Reads one row per set of failures."""
    sets = entries.groupBy("failures").agg(F.count(F.lit(1)).alias("documents"))
    whole = F.lit(mask(POLICIES[policy])).cast("long")
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit"))
                      for r in POLICIES[policy]))
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("failures").bitwiseAND(whole) == F.col("r.bit")
    return (sets.select("failures", "documents", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(failed, F.col("documents")).otherwise(0)).alias("failed"),
                 F.sum(F.when(alone, F.col("documents")).otherwise(0)).alias("only_this")))
