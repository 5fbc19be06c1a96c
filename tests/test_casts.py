"""Lenient casts: what each kind of text becomes."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from martlake.functions.casts import cast_columns, cast_double, cast_float, cast_int, cast_timestamp

INT_CASES = [
    ("7", 7), ("+7", 7), ("  7 ", 7), ("3.7", 3), ("-3.7", -3), ("3.", 3), (".5", 0), (".", None), ("+.", None),
    ("2.0", 2), ("-0.9", 0), ("007", 7), ("1e2", None), ("0x10", None), ("abc", None),
    ("", None), ("1,000", None), ("1.2.3", None), ("2147483648", None), ("-2147483648", -2147483648),
    ("five", None), (None, None),
]

FLOAT_CASES = [
    ("1e2", 100.0), ("12.5", 12.5), (" 12.5 ", 12.5), ("0.00", 0.0), ("1,5", None),
    ("12,50", None), ("1.299,90", None), ("n/a", None), ("-", None), ("abc", None),
    ("Infinity", math.inf), ("-Infinity", -math.inf), (None, None),
    ("1e400", None), ("-1e400", None), ("12d", None), ("1.5f", None), ("0x1p3", None), ("1.5e-1", 0.15), (".5", 0.5), (".", None),
]

TS_CASES = [
    ("2018-01-02", dt.datetime(2018, 1, 2)),
    ("2018-01-02 03:04:05", dt.datetime(2018, 1, 2, 3, 4, 5)),
    ("2018-01-02T03:04:05", dt.datetime(2018, 1, 2, 3, 4, 5)),
    ("2018-01-02T03:04:05-03:00", dt.datetime(2018, 1, 2, 6, 4, 5)),
    ("2018-01", dt.datetime(2018, 1, 1)),
    ("02/01/2018", None), ("2018-02-30", None), ("2022-02-30 10:00:00", None),
    ("pending", None), ("ontem", None), ("n/a", None), (None, None),
    ("12:30:00", None), ("T12:30", None), (" 12:30 ", None), ("12:30+02:00", None),
    (" 2018-01-02 ", dt.datetime(2018, 1, 2)),
]


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_int_cases(spark):
    got = _one(spark, [v for v, _ in INT_CASES], cast_int)
    assert got == [want for _, want in INT_CASES]


def test_float_and_double_cases(spark):
    for fn in (cast_float, cast_double):
        got = _one(spark, [v for v, _ in FLOAT_CASES], fn)
        for (raw, want), value in zip(FLOAT_CASES, got):
            assert value == pytest.approx(want) if want is not None else value is None, raw
    nan = _one(spark, ["NaN"], cast_double)[0]
    assert math.isnan(nan)


def test_numbers_too_large_for_the_type(spark):
    assert _one(spark, ["1e40", "-1e40", "3.4e38"], cast_float) == [None, None, pytest.approx(3.4e38)]
    assert _one(spark, ["1e40"], cast_double) == [1e40]


def test_timestamp_cases_in_utc(spark):
    got = _one(spark, [v for v, _ in TS_CASES], cast_timestamp)
    assert got == [want for _, want in TS_CASES]


def test_casts_do_not_depend_on_ansi_mode(spark):
    values = [v for v, _ in INT_CASES]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = _one(spark, values, cast_int)
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = _one(spark, values, cast_int)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert off == on


def test_threads_know_the_time_zone_of_a_table(spark):
    rows = spark.createDataFrame([("2018-01-02 03:04:05",)], "t string")
    with ThreadPoolExecutor(1) as pool, contextlib.redirect_stdout(io.StringIO()) as plan:
        typed = pool.submit(cast_columns, rows, {"t": "timestamp"}).result()
        typed.explain()
    assert "cast(" in plan.getvalue() and "convert_timezone" not in plan.getvalue()
    assert typed.select(F.unix_timestamp("t")).first()[0] == 1514862245
