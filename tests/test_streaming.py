"""Streaming jobs over files that the tests write one after another."""

from __future__ import annotations

import datetime as dt

from martlake.plans.marketplace import ORDER_REVIEWS, ORDERS
from martlake.streaming import jobs


def _arrive(folder, name, columns, rows):
    """Write made-up rows, given as dicts, as a CSV file."""
    folder.mkdir(exist_ok=True)
    lines = [",".join(columns), *(",".join(r.get(c, "") for c in columns) for r in rows)]
    (folder / name).write_text("\n".join(lines) + "\n")


def test_alert_takes_a_lower_score_that_arrives_later(spark, tmp_path):
    files, log, checkpoint = tmp_path / "in", str(tmp_path / "alerts"), str(tmp_path / "checkpoint")

    def review(score, day):
        return {"review_id": "r", "order_id": "o", "review_score": score, "review_creation_date": day}

    for name, rows in (("a.csv", [review("2", "2024-01-05"), review("5", "2023-01-01")]),
                       ("b.csv", [review("1", "2024-01-09"), review("2", "2024-01-02")]),
                       ("c.csv", [review("2", "2024-01-07")])):
        _arrive(files, name, ORDER_REVIEWS.columns, rows)
        jobs.low_review_alerts_stream(spark, str(files), log, checkpoint)
    found = jobs.latest_per_key(spark, log, ["review_id", "order_id"]).collect()
    assert [tuple(r) for r in found] == [("r", "o", 1, dt.datetime(2024, 1, 2))]


def test_hours_are_utc_in_a_half_hour_zone(spark, tmp_path):
    _arrive(tmp_path / "in", "a.csv", ORDERS.columns,
            [{"order_id": f"o{i}", "customer_id": "c", "order_purchase_timestamp": time}
             for i, time in enumerate(["2024-01-05 10:05:00", "2024-01-05 10:55:00", "2024-01-05 11:00:00"])])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        jobs.hourly_orders_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        found = jobs.latest_per_key(spark, str(tmp_path / "out"), ["hour"]).selectExpr("unix_seconds(hour) % 86400 / 3600", "orders")
        assert sorted(tuple(r) for r in found.collect()) == [(10.0, 2), (11.0, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
