"""Large CSV files read in blocks give the rows that one task reads."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from martlake.plans.jobs import land_parts
from martlake.sources.csv_split import UnlikeParts, parts_scan
from martlake.sources.storage import Lake

COLUMNS = ["id", "title", "message"]


def _write(path, columns, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(columns)
        writer.writerows([row[c] for c in columns] for row in rows)
    return str(path), path.stat().st_size


def _rows(n, seed):
    """Made-up messages with quotes, commas, blank lines and other marks."""
    chance = random.Random(seed)
    marks = ['"', ",", "\n", "\r\n", "\n\n", "é", "😀", " ", "x", "word", '""', "'"]
    return [{"id": str(i), "title": chance.choice(["", " t ", 'a "b"']),
             "message": "".join(chance.choices(marks, k=chance.choice([0, 3, 10, 200 if i % 10 == 0 else 5])))} for i in range(n)]


def test_records_on_one_line_are_not_joined_in_python(spark, tmp_path):
    """Made-up rows with quotes, commas and empty fields, but no line breaks."""
    rows = [{"id": str(i), "title": ["", "a, b", 'say "x"', " t "][i % 4], "message": "é" * (i % 7)} for i in range(80)]
    path = _write(tmp_path / "a.csv", COLUMNS, rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        scan = parts_scan(spark, [path])
        assert Counter(tuple(r) for r in scan.collect()) == Counter(tuple(r[c] or None for c in COLUMNS) for r in rows)
        assert scan.rdd.getNumPartitions() > 2
        assert "MapInArrow" not in scan._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_parts_with_other_columns_land_nothing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lake, rows = Lake(str(tmp_path / "lake")), _rows(5, 1)
    _write(tmp_path / "in" / "a.csv", COLUMNS, rows)
    assert land_parts(spark, str(tmp_path / "in"), lake, "reviews", "2024-07-01").count() == 5
    _write(tmp_path / "in" / "b.csv", COLUMNS[:2], rows)
    with pytest.raises(UnlikeParts):
        land_parts(spark, str(tmp_path / "in"), lake, "reviews", "2024-07-02")
    assert {r.loading_date for r in lake.read(spark, lake.landing_path("reviews")).collect()} == {"2024-07-01"}
