"""The order fact after deliveries in any order equals one built at once."""

from __future__ import annotations

import pytest

from compare import same_rows
from martlake.operators.quality import union_all
from martlake.plans import incremental, star
from martlake.plans.marketplace import BY_NAME
from martlake.sources.raw import raw_table
from martlake.sources.storage import Lake

DELIVERIES = 3


def _dealt(spark, folder):
    """Rows by a hash of the whole row: an order's parts arrive apart."""
    out = {}
    for number in range(DELIVERIES):
        for name in incremental.PARTS:
            rows = raw_table(spark, folder, BY_NAME[name].source)
            out[number, name] = rows.filter(f"pmod(hash({', '.join(rows.columns)}), {DELIVERIES}) = {number}")
    return [{name: out[number, name] for name in incremental.PARTS} for number in range(DELIVERIES)]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_any_order_repeats_and_a_cut_give_the_whole_fact(spark, sf0001, tmp_path, monkeypatch):
    lake, dealt = Lake(str(tmp_path / "lake")), _dealt(spark, sf0001)
    with monkeypatch.context() as cut:
        # the delivery stops when its rows are stored and the fact isn't
        cut.setattr(incremental, "fact_orders", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.apply_delivery(spark, lake, "late", 1, dealt[1])
    for number in (2, 1, 0):
        incremental.apply_delivery(spark, lake, "late", number, dealt[number])
    before = _rows(spark.table("late_fact_orders"))
    ok, why = same_rows(before, _rows(star.fact_orders(spark, sf0001)))
    assert ok, why
    again = incremental.apply_delivery(spark, lake, "late", 2, dealt[0])
    ok, why = same_rows(_rows(again), before)
    assert ok, why
    for name in incremental.PARTS:
        spec = BY_NAME[name].spec
        rejects = union_all([d[name] for d in dealt]).filter(" OR ".join(f"{k} IS NULL" for k in spec.keys)).count()
        assert lake.read(spark, lake.qa_path(name)).filter("reason IS NOT NULL").count() == rejects
