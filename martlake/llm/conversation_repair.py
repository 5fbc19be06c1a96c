"""Cheapest repair of damaged conversations, with an audit of every edit.

A repaired conversation has an optional system turn and then user and
assistant turns by turns.  Finding its cheapest edits is a shortest path
through four states (nothing said yet, and who spoke last).  The path is
searched from the end: each row turns the cost of finishing from each state
into the cost from the state before it.

Long conversations are cut into chunks that are searched side by side.  A
chunk starts from a guess of the costs behind it; the next pass hands it the
costs that the following chunk came to.  Paths merge quickly, so after a pass
or two the costs differ from the guess's by a constant only, which changes no
choice.  The passes end when that holds everywhere.  States are then stitched
from the first chunk to the last, and each chunk writes down its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from martlake.llm.storage import written
from martlake.llm.words import slices

BLANK = " \t\n\v\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5  # costs; keeping a row is free
# states: 0 nothing said, 1 system spoke, 2 user spoke, 3 assistant spoke
SPEAK = (2, 2, 3, 2)  # the state after the only speaker who may follow
NAMES = {2: "user", 3: "assistant"}
KEEP = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})  # by role initial: s, u, a, any other
LEGAL = {(0, 1), (1, 2), (2, 1)}
FINE, CUT, COPY, EMPTY = 0, 4, 8, 12  # a row's fault, added to the number of its role initial
Costs = tuple[int, int, int, int]
END: Costs = (0, 10, 5, 0)

CHUNK = ("part int, number int, open boolean, conv_id long, turns array<long>, roles array<string>, "
         "texts array<string>, digests array<binary>, kinds binary")
PIECE = ("conv_id long, place long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "digest string, lines binary, first_role int, last_role int, first_turn long, last_turn long, turns long")
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


TYPES = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def _batches(rows: Iterable[tuple], schema: str, size: int = 100) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a Spark schema."""
    fields = dict(field.split() for field in schema.split(", "))
    types = [pa.list_(TYPES[kind[6:-1]]) if kind.startswith("array") else TYPES[kind] for kind in fields.values()]
    for held in batched(rows, size):
        yield pa.record_batch([pa.array(v, t) for v, t in zip(zip(*held, strict=True), types, strict=True)], names=list(fields))


def _read(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slices(rows, 100):
        yield from batch.to_pylist()


@cache
def _finish_from(kind: int, after: Costs) -> Costs:
    """Cost of finishing from each state before a row, given those after it."""
    costs = [DELETE + after[state] for state in range(4)]
    if kind < COPY:
        extra = TRUNCATED if kind >= CUT else 0
        for state in range(4):
            ways = [costs[state], extra + REROLE + after[SPEAK[state]]]
            if state in KEEP[kind & 3]:
                ways.append(extra + after[KEEP[kind & 3][state]])
            costs[state] = min(ways)
    for _ in range(2):  # up to two inserted turns lead to any state that they can reach
        costs = [min(cost, INSERT + costs[SPEAK[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _level(costs: Costs) -> Costs:
    """Costs less their minimum: equal for costs that differ by a constant."""
    return tuple(cost - min(costs) for cost in costs)


@cache
def _level_from(kind: int, after: Costs) -> Costs:
    return _level(_finish_from(kind, after))


@cache
def _edits(kind: int, after: Costs, state: int) -> tuple[str, int, int]:
    """The least of the cheapest edits up to and of a row, their cost and the
    state that they lead to."""
    best = _finish_from(kind, after)
    edits, cost = "", 0
    while True:
        extra = TRUNCATED if kind >= CUT else 0
        if DELETE + after[state] == best[state]:
            return edits + "D", cost + DELETE, state
        if INSERT + best[SPEAK[state]] == best[state]:
            edits, cost, state = edits + "I", cost + INSERT, SPEAK[state]
        elif state in KEEP[kind & 3] and extra + after[KEEP[kind & 3][state]] == best[state]:
            return edits + "K", cost + extra, KEEP[kind & 3][state]
        else:
            return edits + "R", cost + extra + REROLE, SPEAK[state]


def costs_before(kinds: bytes, after: Costs) -> list[Costs]:
    """Level costs of finishing before each row of a chunk and, last, after it."""
    found = [after]
    for kind in reversed(kinds):
        found.append(_level_from(kind, found[-1]))
    return found[::-1]


def trace(kinds: bytes, costs: list[Costs], state: int) -> tuple[list[str], int, int]:
    """The edits of each row of a chunk, their cost and the last state."""
    edits, total = [], 0
    for kind, after in zip(kinds, costs[1:], strict=True):
        done, cost, state = _edits(kind, after, state)
        edits.append(done)
        total += cost
    return edits, total, state


def row_kinds(roles: list[str], texts: list[str], digests: list[bytes]) -> bytes:
    """Fault and role initial of each row; the first fault counts."""
    seen, kinds = set(), bytearray()
    for role, text, digest in zip(roles, texts, digests, strict=True):
        last = text.rstrip(BLANK)[-1:]
        fault = EMPTY if not last else COPY if digest in seen else FINE if last in ".!?" else CUT
        kinds.append(fault + ("sua".find(role[0]) % 4 if role else 3))
        seen.add(digest)
    return bytes(kinds)


def _chunks(rows: DataFrame, chunk_rows: int, chunk_chars: int) -> DataFrame:
    """Rows in order, as chunks of one conversation each.

    ``open`` marks chunks whose conversation may go on in another one: long
    conversations, and the first and last of every partition.  ``number``
    counts the open chunks of a partition.
    """
    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, bool, bool]]:
        """Conversation, its rows, whether they are cut off there, and whether more came before."""
        name, held, size, goes_on = None, [], 0, False
        for batch in slices(batches):
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and (conv_id != name or len(held) >= chunk_rows or size >= chunk_chars):
                    yield name, held, conv_id == name, goes_on
                    goes_on, held, size = conv_id == name, [], 0
                name = conv_id
                held.append(row)
                size += len(row[2])
        if held:
            yield name, held, True, goes_on

    def chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part, number, first = TaskContext.get().partitionId(), 0, True
        for conv_id, held, cut_off, goes_on in conversations(rows):
            turns, roles, texts = (list(column) for column in zip(*held, strict=True))
            digests = [xxh3_128_digest(f"{conv_id}:{len(role)}:{role}:{text}".encode())
                       for role, text in zip(roles, texts, strict=True)]
            is_open = first or cut_off or goes_on
            yield part, number, is_open, conv_id, turns, roles, texts, digests, row_kinds(roles, texts, digests)
            number, first = number + is_open, False

    ordered = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text",
                          F.monotonically_increasing_id().alias("row"))
    return (ordered.repartitionByRange("conv_id", "turn", "row").sortWithinPartitions("conv_id", "turn", "row")
            .select("conv_id", "turn", F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" ")))
            .mapInArrow(lambda rows: _batches(chunks(rows), CHUNK), CHUNK))


def _placed(chunks: DataFrame) -> DataFrame:
    """Open chunks with their place in the order of all open chunks, which the
    numbers of chunks in each partition give."""
    counts = chunks.groupBy("part").count().orderBy("part").collect()
    before = np.cumsum([0, *(r["count"] for r in counts)]).tolist()
    starts = chunks.sparkSession.createDataFrame([(r.part, at) for r, at in zip(counts, before)], "part int, before long")
    return chunks.join(F.broadcast(starts), "part").withColumn("place", F.col("before") + F.col("number")).drop("before")


def _searched(chunks: DataFrame) -> DataFrame:
    """One pass over the chunks: ``back``, the costs before each, and ``ends``,
    the state that each state before it leads to."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            back, ends = [], []
            for kinds, after in zip(batch.column("kinds").to_pylist(), batch.column("after").to_pylist(), strict=True):
                costs = costs_before(kinds, tuple(after))
                back.append(costs[0])
                ends.append([trace(kinds, costs, state)[2] for state in range(4)])
            yield pa.record_batch([*batch.columns, pa.array(back, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))],
                                  names=[*batch.schema.names, "back", "ends"])

    return chunks.select("place", "conv_id", "goes_on", "kinds", "after").mapInArrow(
        batches, "place long, conv_id long, goes_on boolean, kinds binary, after array<int>, back array<int>, ends array<int>")


def _without_copies(chunks: DataFrame) -> DataFrame:
    """place, conv_id and kinds of the chunks, where rows also count as copies
    if an earlier chunk of the conversation has them."""
    rows = chunks.select("place", F.explode(F.array_distinct("digests")).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("place").alias("first"))
    late = rows.join(first, "digest").filter("place > first").groupBy("place").agg(F.collect_list("digest").alias("late"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            kinds = []
            for found, digests, late in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                late = set(late or ())
                kinds.append(bytes(COPY + kind % 4 if kind < EMPTY and digest in late else kind
                                   for kind, digest in zip(found, digests, strict=True)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(kinds, pa.binary())],
                                  names=["place", "conv_id", "kinds"])

    return (chunks.select("place", "conv_id", "kinds", "digests").join(late, "place", "left")
            .mapInArrow(batches, "place long, conv_id long, kinds binary"))


def _stitched(chunks: DataFrame) -> DataFrame:
    """place, kinds, after (costs behind the chunk) and state (before it) of
    open chunks."""
    end = F.array(*map(F.lit, END))
    found = written(_without_copies(chunks), "chunk-kinds")
    following = found.select((F.col("place") - 1).alias("place"), F.col("conv_id").alias("next"), F.lit(True).alias("has_next"))
    found = written(_searched(found.join(following, "place", "left").select(
        "place", "conv_id", (F.col("has_next").isNotNull() & F.col("next").eqNullSafe(F.col("conv_id"))).alias("goes_on"),
        "kinds", end.alias("after"))), "chunk-costs")
    while True:
        heard = found.select((F.col("place") - 1).alias("place"), F.col("back").alias("heard"))
        told = found.filter("goes_on").join(heard, "place").filter("heard <> after")
        if told.isEmpty():
            break
        again = _searched(told.withColumn("after", F.col("heard")))
        found = written(found.join(told.select("place"), "place", "left_anti").unionByName(again), "chunk-costs")
    # the first chunk of a conversation starts in state 0, and at first all others are taken to do so
    states = found.withColumn("state", F.lit(0))
    while True:
        states = written(states, "chunk-states")
        before = states.filter("goes_on").select((F.col("place") + 1).alias("place"), F.get("ends", F.col("state")).alias("heard"))
        told = states.join(before, "place", "left").withColumn("heard", F.coalesce("heard", F.lit(0)))
        if told.filter("heard <> state").isEmpty():
            return states.select("place", F.col("kinds").alias("known_kinds"), "after", "state", "goes_on")
        states = told.withColumn("state", F.col("heard")).drop("heard")


def _pieces(chunks: DataFrame) -> DataFrame:
    """What each chunk adds to its conversation's result.  A conversation in
    one piece is hashed here; lines are passed on for the others only."""
    def piece(row: dict) -> tuple:
        kinds, state = row["kinds"], row["state"]
        edits, cost, last = trace(kinds, costs_before(kinds, tuple(row["after"])), state)
        if not row["goes_on"] and last in (1, 2):  # an assistant turn ends the conversation
            closing = "I" if last == 2 else "II"
            edits, cost = [*edits, closing], cost + INSERT * len(closing)
        lines = []
        for done, role, text in zip(edits, [*row["roles"], ""], [*row["texts"], ""], strict=False):
            for edit in done:
                if edit in "IR":
                    state = SPEAK[state]
                    lines.append(f"{NAMES[state]}:{text if edit == 'R' else ''}")
                elif edit == "K":
                    state = KEEP["sua".find(role[0])][state]
                    lines.append(f"{role}:{text}")
        faults = np.bincount(np.frombuffer(kinds, np.uint8) >> 2, minlength=4).tolist()
        initials, turns = [kind & 3 for kind in kinds], row["turns"]
        illegal = sum(pair not in LEGAL for pair in zip(initials, initials[1:]))
        repaired, known = "\n".join(lines).encode(), [t for t in turns if t is not None]
        return (row["conv_id"], row["place"], faults[3], faults[2], faults[1], illegal, cost, "".join(edits),
                None if row["open"] else hashlib.sha256(repaired).hexdigest(), repaired if row["open"] else None,
                initials[0], initials[-1], *((known[0], known[-1]) if known else (None, None)), len(set(known)))

    return chunks.mapInArrow(lambda rows: _batches(map(piece, _read(rows)), PIECE), PIECE)


def _joined(pieces: DataFrame) -> DataFrame:
    """One row per conversation from its pieces, read in order.  Only the
    audit, which the result holds anyway, is kept while a conversation is read."""
    def results(rows: Iterator[dict]) -> Iterator[tuple]:
        name, sums = None, None

        def result() -> tuple:
            gaps = last_turn - first_turn + 1 - turns if turns else 0
            return name, gaps, *sums, "".join(audit), digest or repaired.hexdigest()

        for row in rows:
            if sums is None or row["conv_id"] != name:
                if sums is not None:
                    yield result()
                name, sums, audit, repaired, filled = row["conv_id"], [0] * 5, [], hashlib.sha256(), False
                last_role, first_turn, last_turn, turns = None, row["first_turn"], None, 0
            digest = row["digest"]
            for i, column in enumerate(("blank", "duplicate", "truncated", "illegal", "cost")):
                sums[i] += row[column]
            sums[3] += last_role is not None and (last_role, row["first_role"]) not in LEGAL
            last_role = row["last_role"]
            if row["turns"]:
                first_turn = row["first_turn"] if first_turn is None else first_turn
                turns += row["turns"] - (row["first_turn"] == last_turn)
                last_turn = row["last_turn"]
            audit.append(row["audit"])
            if row["lines"]:
                repaired.update((b"\n" if filled else b"") + row["lines"])
                filled = True
        if sums is not None:
            yield result()

    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        lambda rows: _batches(results(_read(rows)), RESULT, 1000), RESULT)


def repaired(rows: DataFrame, conversations: DataFrame, chunk_rows: int = 2000, chunk_chars: int = 1_000_000) -> DataFrame:
    """Faults, cheapest repair and its audit for every conv_id of ``conversations``.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.
    Rows are taken by turn, NULL first, and rows of one turn as they come.  A
    NULL role or text reads as one space.  Repeated rows are duplicates, and a
    NULL conv_id is a conversation of its own.  Returns conv_id, gaps (missing
    turn numbers), blank, duplicate, truncated (rows by first fault), illegal
    (neighbouring roles that can't follow each other), cost, audit (initials of
    Delete, Insert, Keep and Rerole) and repaired_sha256 (digest of the
    repaired ``role:text`` lines).  A conversation without rows has zeros, an
    empty audit and the digest of an empty text.
    """
    chunks = written(_chunks(rows, chunk_rows, chunk_chars), "conversation-chunks")
    columns = ["open", "conv_id", "turns", "roles", "texts"]
    whole = chunks.filter("NOT open").select(
        *columns, "kinds", F.lit(0).cast("long").alias("place"), F.array(*map(F.lit, END)).alias("after"),
        F.lit(0).alias("state"), F.lit(False).alias("goes_on"))
    placed = _placed(chunks.filter("open"))
    cut = placed.drop("kinds").join(_stitched(placed), "place").select(
        *columns, F.col("known_kinds").alias("kinds"), "place", "after", "state", "goes_on")
    found = _joined(_pieces(whole.unionByName(cut)))
    names = conversations.select(F.col("conv_id").cast("long").alias("name")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return (names.join(found, F.col("name").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
            .withColumnRenamed("name", "conv_id").fillna(0, [c for c in found.columns if c not in ("conv_id", *empty)]).fillna(empty))
