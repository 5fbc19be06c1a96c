"""Properties checked on generated input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from martlake.operators.quality import TableSpec, conform, quarantine

BLANK = "[ \t\n\x0b\f\r]"
INT_RULE = re.compile(f"{BLANK}*([+-]?)([0-9]*)(\\.[0-9]*)?{BLANK}*")


def int_rule(text: str | None) -> int | None:
    """The integer rule in plain Python: sign, digits, optional fraction
    dropped toward zero; anything else or out of 32-bit range is None."""
    if text is None:
        return None
    m = INT_RULE.fullmatch(text)
    if not m or (m.group(2) == "" and m.group(3) is None):
        return None
    value = int(m.group(1) + "0" + m.group(2))
    return value if -2**31 <= value < 2**31 else None


texts = st.one_of(st.none(), st.text(alphabet=" 0123456789+-.eE,x\t", max_size=12),
                  st.integers(-2**33, 2**33).map(str))


SPEC = TableSpec("t", ("a", "b"), "a or b null", {"n": "int"})
cell = st.one_of(st.none(), st.sampled_from(["", " ", "x", "y", " x"]))
rows = st.lists(st.tuples(cell, cell, st.one_of(st.none(), st.sampled_from(["1", "2.5", "z"]))),
                max_size=60)


@settings(max_examples=5, deadline=None)
@given(rows)
def test_split_is_exact_and_disjoint(spark, data):
    df = spark.createDataFrame(data, "a string, b string, n string")
    kept = conform(df, SPEC).collect()
    rejected = quarantine(df, SPEC).collect()
    assert len(kept) + len(rejected) == len(data)
    assert all(r.a is not None and r.b is not None for r in kept)
    assert all((r.a is None or r.b is None) and r.reason == SPEC.reason for r in rejected)
    # repeated rows are kept on both sides, blank keys count as present
    assert sorted(((r.a, r.b) for r in kept), key=repr) == \
        sorted(((a, b) for a, b, _ in data if a is not None and b is not None), key=repr)
