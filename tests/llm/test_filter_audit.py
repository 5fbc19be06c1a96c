"""Term matrix and filter audit against counts in plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from martlake.llm.filter_audit import filter_audit
from martlake.llm.term_matrix import term_matrix

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# made-up documents: long and short, repetitive, shouting, with symbols, copies, NULL and empty
TEXTS = [" ".join(f"word{i * k % 131}" for i in range(130)) for k in (1, 2, 3)] + [
    "same " * 200, "LOUD WORDS " * 5, "a#b", "a#b", "", None, "é\x0bè", " ".join(map(str, range(150))) + " $", "same " * 200]
DOCS = [(i, text, [None, "en", "de"][i % 3], "extra") for i, text in enumerate(TEXTS)]
LABELS = [(i, i % 2, int(i % 4 == 0)) for i in range(0, 12, 1) if i != 5] + [(None, 1, 1)]


def test_matrix_has_one_number_for_each_word(spark):
    df = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, rows string").repartition(3)
    found, numbers = {}, {}
    for shard in term_matrix(df, ["doc_id"], shard_terms=100).collect():
        for at, row in enumerate(shard.rows):
            entries = slice(shard.starts[at], shard.starts[at + 1])
            found[row.doc_id] = dict(zip(shard.terms[entries], shard.counts[entries], strict=True))
    for doc_id, text, *_ in DOCS:
        counts = Counter(WORDS.findall(text or ""))
        assert sorted(counts.values()) == sorted(found[doc_id].values())
        for word, count in counts.items():
            numbers.setdefault(word, {n for n, c in found[doc_id].items() if c == count})
            numbers[word] &= found[doc_id].keys()
    assert all(numbers.values())
    assert len(set().union(*found.values())) == len(numbers)


def test_few_shards_share_a_file(spark):
    """Parquet holds all rows of a small file at once, and a shard may have many megabytes."""
    docs = spark.range(1000).selectExpr("id AS doc_id", "concat_ws(' ', sequence(id, id + 9)) AS text").coalesce(1)
    matrix = term_matrix(docs, ["doc_id"], shard_terms=1000)
    assert matrix.count() == 10
    assert len(set(matrix.inputFiles())) >= 5


def _audit() -> dict[tuple, tuple]:
    labels = {i: (q == 1, t == 1) for i, q, t in LABELS}
    first = {text or "": i for i, text, *_ in reversed(DOCS)}
    fails = []
    for doc_id, text, lang, _ in DOCS:
        text = text or ""
        words = WORDS.findall(text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < doc_id}
        fails.append((lang or "", {k for k, v in failed.items() if v}, *labels.get(doc_id, (False, False))))
    out = {}
    for part in {lang for lang, *_ in fails}:
        rows, removed = [f[1:] for f in fails if f[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                left = [r for r in rows if not r[0] & set(order[:step - 1])]
                here = [r for r in left if letter in r[0]]
                removed[letter] += len(here)
                out[part, order, step] = (len(left) - len(here), len(here), sum(letter in r[0] for r in rows) - len(here),
                                          sum(r[0] == {letter} for r in rows), sum(r[1] for r in here), sum(r[2] for r in here))
        out |= {key: (*out[key], removed[key[1][key[2] - 1]]) for key in out if key[0] == part}
    return out


def test_every_order_and_step(spark):
    df = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, digest string").repartition(3)
    found = filter_audit(df, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int"))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in found.collect()} == _audit()
    assert filter_audit(df.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
