"""How five text filters interact, whatever order they are applied in.

Every document is judged by all filters once.  What each order removes at
each step then follows from the number of documents with each set of failures.

The filters remove a document if:

- A: it has under 100 words
- B: its different words are under 80 % of its words
- C: over 10 % of its characters are A-Z
- D: it holds any of ``#$%&*|``
- E: a document with a smaller doc_id has the same text
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.storage import written
from martlake.llm.term_matrix import row_measures, term_matrix

FILTERS = "ABCDE"
LAST_ID = 2**63 - 1


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, part (lang), digest of the text, and fails: the letters of the
    filters A to D that each document fails, in order."""
    text = F.coalesce("text", F.lit(""))
    known = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.md5(text).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)).alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("symbols"), text.alias("text"))
    measured = row_measures(term_matrix(known, ["doc_id", "part", "digest", "capitals", "symbols"]))
    letters = [F.when(fails, letter).otherwise("") for letter, fails in {
        "A": F.col("n_words") < 100, "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": F.col("capitals"), "D": F.col("symbols")}.items()]
    return measured.select("doc_id", "part", "digest", F.concat(*letters).alias("fails"))


def _counted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents by part, labels and set of failures.

    A text's first document passes E and all others fail it, so the others
    are counted as all documents less the first ones.  No join gathers copies.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = written(failures(docs).join(known, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "digest", "part", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"), "fails"), "filter-failures")
    kind = ["part", "good", "toxic", "fails"]
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    every = rows.groupBy(kind).agg(F.count(F.lit(1)).alias("copies"), F.lit(0).cast("long").alias("firsts"))
    firsts = first.groupBy(kind).agg((-F.count(F.lit(1))).alias("copies"), F.count(F.lit(1)).alias("firsts"))
    sums = every.unionByName(firsts).groupBy(kind).agg(F.sum("copies").alias("copies"), F.sum("firsts").alias("firsts"))
    return sums.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("fails"), F.col("firsts").alias("documents")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), F.col("copies").alias("documents")))).alias("set")
    ).select("part", "good", "toxic", "set.*")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order of the filters.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic.
    Returns one row per part (lang; NULL is the empty string), filter_order
    and step, with the numbers of documents kept after the step, removed by
    it, redundant (fail its filter, but removed before), unique_fails (fail its
    filter only), good_lost and toxic_lost (removed here, with that label), and
    shapley: what its filter removes, summed over all orders.  NULL texts are
    empty.  Of rows that share doc_id and text one counts as the first, and a
    NULL doc_id comes after all others.
    """
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = (_counted(docs, labels).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("before", F.expr("left(filter_order, step - 1)"))
             # a filter before this one removed the document if taking out its failures changes the text
             .withColumn("gone", F.expr("translate(before, fails, '') <> before"))
             .withColumn("failed", F.expr("contains(fails, filter)")))

    def documents(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("documents")).otherwise(0))

    sums = steps.groupBy("part", "filter_order", "step", "filter").agg(
        documents("NOT gone AND NOT failed").alias("kept"), documents("NOT gone AND failed").alias("removed"),
        documents("gone AND failed").alias("redundant"), documents("fails = filter").alias("unique_fails"),
        documents("NOT gone AND failed AND good").alias("good_lost"), documents("NOT gone AND failed AND toxic").alias("toxic_lost"))
    return sums.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
