"""Jobs that change every table of a lake: erasure and migration."""

from __future__ import annotations

import datetime as dt

import pytest

from martlake.operators.star import STAR_TABLES
from martlake.plans import jobs, migration
from martlake.plans.conform import land_frames, raw_tables
from martlake.plans.releases import rows_changed
from martlake.session import scratch_dir
from martlake.sources.storage import Lake

PREFIX = "whole"


def _filled(spark, folder: str, **options) -> Lake:
    lake = Lake(scratch_dir(spark, "lake"), catalog_prefix=PREFIX, **options)
    land_frames(raw_tables(spark, folder), lake, PREFIX, "2024-07-01")
    jobs.conform_job(spark, jobs.landed_tables(spark, lake, PREFIX), lake)
    jobs.transform_job(spark, lake, PREFIX)
    return lake


def _to_erase(lake: Lake, spark) -> dict[str, set[str]]:
    """The ids to erase, found row by row."""
    people = [(r[0] and r[0].strip(), r[1].strip()) for r in lake.read(spark, lake.conformed_path("customers")).select(
        "customer_unique_id", "customer_id").collect()]
    orders = [(r[0].strip(), r[1].strip(), r[2]) for r in lake.read(spark, lake.conformed_path("orders")).select(
        "order_id", "customer_id", "order_purchase_timestamp").collect()]
    latest = max(bought for *_, bought in orders if bought)
    cutoff = latest.replace(year=latest.year - 3)
    last: dict[str, dt.datetime] = {}
    times: dict[str, list[dt.datetime]] = {}
    for _, customer, bought in orders:
        if bought:
            times.setdefault(customer, []).append(bought)
    for person, customer in people:
        for bought in times.get(customer, []) if person is not None else []:
            last[person] = max(bought, last.get(person, bought))
    persons = {p for p, bought in last.items() if bought < cutoff}
    customers = {c for p, c in people if p in persons}
    return {"customer_unique_id": persons, "customer_id": customers, "order_id": {o for o, c, _ in orders if c in customers}}


def test_lake_moves_to_another_format(spark, sf0001):
    old = _filled(spark, sf0001)
    before = {t: old.read(spark, p).count() for t, p in jobs.stored_tables(old, PREFIX).items()}
    new = Lake(scratch_dir(spark, "lake"), fmt="orc", buckets=2, catalog_prefix=f"{PREFIX}_orc")
    rows = {(r.layer, r.table_name): r.rows for r in migration.migrate_lake(spark, old, new, PREFIX).collect()}
    assert rows == {t: 2 * n if t[0] == "qa" else n for t, n in before.items()}
    assert {t: old.read(spark, p).count() for t, p in jobs.stored_tables(old, PREFIX).items()} == before
    for name in STAR_TABLES:
        migration.check_copy(old.read(spark, old.star_path(name)), spark.table(f"{PREFIX}_{name}"), name)
    orders = old.read(spark, old.conformed_path("orders"))
    with pytest.raises(migration.CopyDiffers):
        migration.check_copy(orders, orders.limit(5), "orders")


def test_equal_tables_are_told_by_their_sums_alone(spark, monkeypatch):
    rows = [(i % 7, str(i)) for i in range(50)] + [(None, "x")] * 2
    table, turned = (spark.createDataFrame(r, "a int, b string") for r in (rows, rows[::-1]))
    monkeypatch.setattr(migration, "rows_changed", None)  # would shuffle every row
    migration.check_copy(table, turned, "table")
    monkeypatch.undo()
    for other in (rows[1:] + rows[-1:], rows + rows[:1], []):
        with pytest.raises(migration.CopyDiffers):
            migration.check_copy(table, spark.createDataFrame(other, "a int, b string"), "table")
