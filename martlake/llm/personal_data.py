"""Personal data in free text, with SQL functions only.

Four kinds have a fixed form: e-mail addresses, IPv4 addresses, payment cards
and phone numbers.  Other identifiers are found by their surroundings.  Known
identifiers (the four kinds and long hexadecimal keys) induce lexical
patterns: the two words before them.  Patterns and the texts they introduce
form a graph, and scores flow over it: a pattern is as good as the mean of
what it introduces, an unknown text as good as the best other pattern that
introduces it.  After a few rounds, whatever a trusted pattern introduces counts as an identifier too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import unused_name, written

# Possessive quantifiers and look-behinds change no match; they keep the time
# in proportion to the text, whatever it holds.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "context"]
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
# a word with a digit, whole
NUMBERED = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
MOST_SENT = 1_000_000  # spans that are sent to every executor, 12 bytes each; beyond that, documents are shuffled
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _bind(value: Column, use) -> Column:
    """Evaluate ``value`` once per row and pass it on."""
    return F.transform(F.array(value), use)[0]


def _sums_before(sizes: Column, block: int = 128) -> Column:
    """For every element of an array of integers, the sum of those before it."""
    def add(total: Column, x: Column) -> Column:
        return total + x

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), add)

    def within(sizes: Column) -> Column:
        blocks = F.sequence(F.lit(0), ((F.size(sizes) - 1) / block).cast("int"))
        return _bind(
            F.transform(blocks, lambda b: total(F.slice(sizes, b * block + 1, F.lit(block)))),
            lambda sums: F.flatten(F.transform(blocks, lambda b: _bind(
                total(F.slice(sums, F.lit(1), b)),
                lambda before: _bind(
                    F.slice(sizes, b * block + 1, F.lit(block)),
                    lambda part: F.transform(part, lambda _, i: before + total(
                        F.slice(part, F.lit(1), i))))))))

    return F.when(F.size(sizes) > 0, _bind(sizes, within)).otherwise(F.array().cast("array<int>"))


def _places(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` in order, as structs of start, found and before:
    the text between the previous match and this one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def located(found: Column) -> Column:
        return _bind(between, lambda between: _bind(
            _sums_before(F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                                    lambda f, b: F.length(f) + F.length(b))),
            lambda sums: F.transform(found, lambda f, i: F.struct(
                (F.get(sums, i) + F.length(F.get(between, i))).alias("start"),
                f.alias("found"), F.get(between, i).alias("before")))))

    return _bind(found, located)


def _luhn(digits: Column) -> Column:
    def doubled(digit: Column, i: Column, size: Column) -> Column:
        value = digit.cast("int") * F.when((size - i) % 2 == 0, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)

    each = F.filter(F.split(digits, ""), lambda d: d != "")
    return F.aggregate(F.transform(each, lambda d, i: doubled(d, i, F.length(digits))),
                       F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return ~F.exists(F.split(found, r"\."), lambda part: ~part.rlike("^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans_of(text: Column, kind: str) -> Column:
    pattern, hint = PATTERNS[kind], HINTS[kind]
    valid = F.filter(_places(text, pattern), lambda m: _valid(kind, m["found"]))
    spans = F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
        (m["start"] + F.length(m["found"])).alias("end")))
    present = F.contains(text, F.lit(hint)) & text.rlike(pattern) if hint else text.rlike(pattern)
    return F.when(present, spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """Sorted spans of the four fixed kinds; code points, end exclusive.

    Matches of one kind don't overlap; a match that fails its check (parts of
    an address over 255, the number of digits, the card's check digit) is
    dropped.  NULL text has no spans.
    """
    return F.array_sort(F.flatten(F.array(*(_spans_of(text, kind) for kind in PATTERNS))))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _numbered_words(found: DataFrame) -> DataFrame:
    """Words with a digit outside the base spans, and base spans themselves,
    each with the two words before it (column pattern)."""
    words = F.when(F.col("text").rlike("[0-9]"), _places(F.col("text"), NUMBERED))
    rows = found.select("row", "spans", F.posexplode(words).alias("place", "word"))
    # quotes and punctuation around a word aren't part of the identifier
    core = F.regexp_extract("word.found", r"^[^A-Za-z0-9]*+(.*[A-Za-z0-9])", 1)
    lead = F.length(F.regexp_extract("word.found", "^[^A-Za-z0-9]*+", 0))
    near = F.right(F.col("word.before"), F.lit(80))
    near = F.when(F.length("word.before") > 80, F.regexp_replace(near, r"^[\p{L}=:]+", "")).otherwise(near)  # no half words
    before = F.split(F.trim(F.regexp_replace(F.lower(near), r"[^\p{L}=:]+", " ")), " ")
    start = F.col("word.start") + lead
    rows = rows.select(
        "row", core.alias("value"), start.alias("start"), (start + F.length(core)).alias("end"), "spans",
        F.array_join(F.slice(before, F.greatest(F.size(before) - 1, F.lit(1)), F.lit(2)), " ").alias("pattern"))
    known = F.exists("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    return rows.select("row", "value", "start", "end", "pattern", known.alias("known"))


def induced_patterns(words: DataFrame, rounds: int = 3, trust: float = 0.8, support: int = 3) -> DataFrame:
    """Patterns whose introduced texts are identifiers with a mean score of at
    least ``trust``, ``support`` different ones or more.

    ``words`` has value, pattern and seed (known to be an identifier).  What a
    pattern says of a value never counts for that pattern itself.
    """
    edges = written(words.filter((F.col("pattern") != "") & (F.col("value") != ""))
                    .groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")),
                    "pattern-values")
    scored = edges.withColumn("score", F.col("seed"))
    for left in reversed(range(rounds)):
        good = written(scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("support")),
                       "pattern-trust")
        if left:
            said = edges.join(good.filter(F.col("support") >= support).drop("support"), "pattern")
            best = written(said.groupBy("value").agg(F.max(F.struct("trust", "pattern")).alias("best")), "value-scores")
            other = (said.join(best, "value").filter("pattern <> best.pattern").groupBy("value")
                     .agg(F.max("trust").alias("other")))
            heard = F.when(F.col("best.pattern") == F.col("pattern"), F.col("other")).otherwise(F.col("best.trust"))
            scored = (edges.join(best, "value", "left").join(other, "value", "left")
                      .withColumn("score", F.greatest("seed", heard)))
    return good.filter((F.col("trust") >= trust) & (F.col("support") >= support)).select("pattern")


def _row() -> Column:
    """What tells documents apart, also those without an id or with the same."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"))


def personal_spans(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """doc_id, text_hash, base and spans (arrays of start, kind, end) of every
    document.

    ``spans`` holds the base spans and those found by context: words of at
    least ``min_length`` characters with a digit.  Hexadecimal keys of 32 to
    128 digits are seeds and count as found by context themselves.
    ``text_hash`` tells texts with one doc_id apart.
    """
    found = docs.select(_row().alias("row"), "text", base_spans(F.col("text")).alias("spans"))
    key = F.col("value").rlike("^[0-9A-Fa-f]{32,128}$")
    words = written(_numbered_words(found).withColumn("key", key)
                    .withColumn("seed", F.col("known") | F.col("key")), "numbered-words")
    fresh = words.filter(~F.col("known") & (F.length("value") >= min_length))
    trusted = fresh.join(induced_patterns(words).withColumn("trusted", F.lit(True)), "pattern", "left")
    more = written(trusted.filter("key OR trusted").groupBy("row").agg(F.collect_set(F.struct(
        "start", F.lit(KINDS.index("context")).alias("kind"), "end")).cast(SPAN).alias("more")), "context-spans")
    base = docs.select(_row().alias("row"), base_spans(F.col("text")).alias("base"))
    return base.join(more, "row", "left").select(
        "row.*", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPAN)))).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the name of the first.
    NULL and empty texts stay as they are.
    """
    row, found = unused_name(docs, "row"), unused_name(docs, "spans")
    spans = written(personal_spans(docs).filter(F.size("spans") > 0).select(
        F.struct("doc_id", "text_hash").alias(row), F.col("spans").alias(found)).dropDuplicates([row]), "spans")
    merged = F.aggregate(found, F.array().cast(SPAN), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] > s["start"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.element_at(done, -1)["kind"].alias("kind"),
            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def pieces(spans: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            last = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
            return F.concat(F.substring(F.col("text"), last + 1, s["start"] - last), F.get(names, s["kind"]))
        end = F.element_at(spans, -1)["end"]
        return F.concat(F.array_join(F.transform(spans, piece), ""),
                        F.substring(F.col("text"), end + 1, F.length("text")))

    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(_bind(merged, pieces))
    few = (spans.agg(F.sum(F.size(found))).first()[0] or 0) <= MOST_SENT
    return docs.withColumn(row, _row()).join(F.broadcast(spans) if few else spans, row, "left").select(
        *(text.alias(c) if c == "text" else F.col(c) for c in docs.columns))
