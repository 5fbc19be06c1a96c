"""Chat transcripts in plain text, turned into turns with roles.

A hidden Markov model reads a transcript line by line.  Its states are who
speaks; what it sees of a line is the speaker marker, if any, whether a blank
line stands before it, and its length.  Viterbi's algorithm finds the most
likely speakers of all lines together, so turns without a marker get theirs
from the turns around them, and text that only looks like a marker stays text.
Turns are then written in one form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import unused_name
from martlake.llm.words import slices

ROLES = ("system", "user", "assistant")
#: Names that transcripts give the three speakers.
MARKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|question|q|me|customer",
    "assistant": "assistant|ai|bot|answer|a|gpt|agent",
}
MARKER = re.compile(r"[\s#*>\[<|]*(?:" + "|".join(f"(?P<{role}>{names})" for role, names in MARKERS.items())
                    + r")[\s*\]>|]*[:：]\s?", re.IGNORECASE).match
# log-probabilities: rows are the speaker before, columns the speaker of the line
FIRST = np.log([0.25, 0.7, 0.05])
SAME_TURN = np.log([[0.98, 0.01, 0.01], [0.005, 0.98, 0.015], [0.005, 0.015, 0.98]])
NEXT_TURN = np.log([[0.04, 0.9, 0.06], [0.001, 0.04, 0.959], [0.001, 0.959, 0.04]])
AFTER_BLANK = np.log([[0.08, 0.85, 0.07], [0.005, 0.15, 0.845], [0.005, 0.845, 0.15]])  # another turn, unless the lines around speak for a paragraph
MARKED_RIGHT = np.log([0.001, 0.98])  # a marker of another role, of this role
LOOKS_MARKED = np.log(0.02)  # text that begins like a marker
LONG_LINE = 200
LONG = np.log([[0.8, 0.2], [0.75, 0.25], [0.4, 0.6]])  # short and long lines by role


def speakers(lines: list[str]) -> tuple[list[int], list[str], list[bool]]:
    """Role number of every line with text, the line without the marker that
    opens its turn, and whether a marker does."""
    scores, back, marks = None, [], []
    blank, said = False, []
    for line in lines:
        if not line.strip():
            blank = True
            continue
        found = MARKER(line)
        said.append(line)
        marks.append(found)
        seen = LONG[:, int(len(line) > LONG_LINE)]
        right = MARKED_RIGHT[[int(found.lastgroup == role) for role in ROLES]] if found else 0
        if scores is None:
            scores = FIRST + seen + right
        else:
            ways = AFTER_BLANK if blank else SAME_TURN
            opens = np.zeros((3, 3), bool)
            if found:
                text = np.where(np.eye(3) > 0, ways + LOOKS_MARKED, -np.inf)
                opens = NEXT_TURN + right > text
                ways = np.maximum(NEXT_TURN + right, text)
            ways = scores[:, None] + ways
            back.append((ways.argmax(0), opens))
            scores = ways.max(0) + seen
        blank = False
    if scores is None:
        return [], [], []
    path, opened = [int(scores.argmax())], []
    for best, opens in reversed(back):
        before = int(best[path[-1]])
        opened.append(bool(opens[before, path[-1]]))
        path.append(before)
    path, opened = path[::-1], [marks[0] is not None, *reversed(opened)]
    opened = [opens and mark.lastgroup == ROLES[role] for opens, mark, role in zip(opened, marks, path, strict=True)]
    return path, [line[mark.end():] if opens else line for line, mark, opens in zip(said, marks, opened, strict=True)], opened


def turns(text: str | None) -> list[tuple[str, str]]:
    """Roles and texts of a transcript's turns, in order.

    A turn ends where the speaker changes or a marker opens another one.
    Blank lines within a turn stay, those between turns go.  NULL and blank
    transcripts have no turns.
    """
    lines, out, blanks = (text or "").split("\n"), [], []
    found = zip(*speakers(lines), strict=True)
    for line in lines:
        if not line.strip():
            blanks.append(line)
            continue
        role, said, opens = next(found)
        if out and out[-1][0] == ROLES[role] and not opens:
            out[-1][1].extend([*blanks, said])
        else:
            out.append((ROLES[role], [said]))
        blanks = []
    return [(role, "\n".join(said)) for role, said in out]


def rendered(found: list[tuple[str, str]]) -> str:
    """Turns in the form that chat models are trained on."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in found)


def parsed(transcripts: DataFrame) -> DataFrame:
    """The columns of ``transcripts`` but ``text``, with turns (role, text) and
    the rendered chat.  Where it has columns of these names, the new ones get
    an underscore more."""
    keys = [c for c in transcripts.columns if c != "text"]
    turns_name, chat_name = unused_name(transcripts, "turns"), unused_name(transcripts, "chat")
    schema = (transcripts.select(keys)
              .withColumn(turns_name, F.lit(None).cast("array<struct<role:string,text:string>>"))
              .withColumn(chat_name, F.lit(None).cast("string")).schema)
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            found = [turns(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [*(batch.column(k) for k in keys),
                 pa.array([[{"role": r, "text": t} for r, t in f] for f in found], turn),
                 pa.array([rendered(f) for f in found], pa.string())], names=schema.names)

    return transcripts.mapInArrow(batches, schema)
