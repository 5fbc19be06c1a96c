"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from martlake.llm.conversation_repair import repaired

BLANK = " \t\n\v\f\r"


def _fits(last: str, initial: str) -> bool:
    return last + initial in ("s", "u", "su", "ua", "au")


def _searched(rows: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest, by
    trying edits in the order of their cost and then of their initials."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0))
    seen, faults = set(), []
    for _, role, text in rows:
        left = text.strip(BLANK)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "fine" if left[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(not _fits(a[1][0], b[1][0]) for a, b in zip(rows, rows[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest
        if (at, last) in done:
            continue
        done.add((at, last))
        speakers = [s for s in ("user", "assistant") if _fits(last, s[0])]
        for speaker in speakers:
            heapq.heappush(queue, (cost + 5, audit + "I", at, speaker[0], (*lines, f"{speaker}:")))
        if at < len(rows):
            (_, role, text), fault = rows[at], faults[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
            if fault in ("fine", "truncated"):
                extra = 5 * (fault == "truncated")
                if _fits(last, role[0]):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                for speaker in speakers:
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, speaker[0], (*lines, f"{speaker}:{text}")))


def test_repairs_are_the_cheapest_across_chunks(spark):
    chance = random.Random(4)  # made-up turns, many of them faulty on purpose
    talks = {c: [(chance.choice([None, *range(12)]) if c % 5 == 0 else t, chance.choice(["user", "assistant"] * 3 + ["system", "tool", None]),
                  f"{chance.choice('abcdefg')}{chance.choice(['.', '!', '?', '. ', '', ' '])}" if chance.random() < 0.9 else chance.choice(["", " \n", None]))
                 for t in sorted(chance.sample(range(60), size))]
             for c, size in enumerate([1, 2, 3, 5, 8, 13, 21, 40, 40, 40])}
    # rows that share a turn keep their order, so each turn number stands for one text here
    talks = {c: list({t: (t, r, x) for t, r, x in rows}.values()) for c, rows in talks.items()}
    rows = [(c, *row, "kept out") for c, talk in talks.items() for row in talk]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    names = spark.createDataFrame([(c,) for c in [*talks, 99, 99]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repaired(df, names, chunk_rows=4).collect()}
    assert found == {**{c: _searched(talk) for c, talk in talks.items()}, 99: _searched([])}


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired(df, df).collect() == []
