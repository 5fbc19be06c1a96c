"""Lenient casts from landed text to typed columns.

Landing tables hold every value as text.  Conforming retypes the declared
columns; a value that does not parse becomes NULL and never fails the job
or rejects the row.  All casts are built-in expressions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text accepted as an integer: optional sign, digits, optional fraction.
INT_TEXT = r"^\s*([+-]?)(\d*)(\.\d*)?\s*$"
# Text accepted as a float: decimal or exponent notation, NaN or infinity.
FLOAT_TEXT = (r"(?i)^\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)\s*$")
# A clock time followed by a zone designator (Z, an offset or a region name).
ZONED_TIME = r"\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?\s*[A-Za-z+-]"
# A date starts with its year; a clock time alone would mean today.
DATED = r"^[\x00-\x20]*[+-]?\d{4}"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cast_int(col: Column | str) -> Column:
    """Parse text as a 32-bit int, truncating any fraction toward zero.

    '3.7' gives 3, '-3.7' gives -3, '.5' gives 0; exponents, thousands
    separators and values outside the int range give NULL.
    """
    s = _text(col)
    has_digits = s.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")
    whole = F.concat(F.regexp_extract(s, INT_TEXT, 1), F.lit("0"),
                     F.regexp_extract(s, INT_TEXT, 2))
    return F.when(has_digits, whole.try_cast("int"))


def _cast_number(s: Column, kind: str) -> Column:
    value = s.try_cast(kind)
    in_range = (F.abs(value) < F.lit(float("inf"))) | s.rlike("(?i)inf|nan")
    return F.when(s.rlike(FLOAT_TEXT) & in_range, value)


def cast_float(col: Column | str) -> Column:
    """Parse text as a 32-bit float; decimal or exponent notation, NaN and
    Infinity allowed, surrounding blanks ignored, anything else NULL (also the
    type suffixes and hexadecimal digits that programming languages allow, and
    numbers too large for the type)."""
    return _cast_number(_text(col), "float")


def cast_double(col: Column | str) -> Column:
    """Parse text as a 64-bit float, as ``cast_float`` does."""
    return _cast_number(_text(col), "double")


def _session_zone() -> str | None:
    """The active session's time zone; None in threads without an active
    session, where the plan has to ask the session that runs it."""
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else None


def _zone_column(zone: str | None) -> Column:
    return F.lit(zone) if zone else F.current_timezone()


def cast_timestamp(col: Column | str, zone: str | None = None) -> Column:
    """Parse an ISO date or date-time as a UTC timestamp.

    A bare date is midnight, a missing day or month is the first, a zone
    designator in the text is honoured, and impossible calendar values
    ('2022-02-30'), other layouts ('02/01/2022') or clock times without a date
    give NULL.  Text without a
    zone is read as UTC whatever the session time zone is, which ``zone`` names
    where no session is active.
    """
    s = _text(col)
    zone = zone or _session_zone()
    if zone in ("UTC", "Etc/UTC", "Z", "GMT", "+00:00"):
        return F.when(s.rlike(DATED), s.try_cast("timestamp"))
    wall = s.try_cast("timestamp_ntz")
    as_utc = F.convert_timezone(F.lit("UTC"), _zone_column(zone), wall).cast("timestamp")
    return F.when(s.rlike(DATED), F.when(s.rlike(ZONED_TIME), s.try_cast("timestamp")).otherwise(as_utc))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of a timestamp, for calendar bucketing
    (dates, months, hours and weekdays) that must not follow the session zone."""
    ts = _text(ts)
    zone = _session_zone()
    wall = ts.cast("timestamp_ntz")
    if zone in ("UTC", "Etc/UTC", "Z", "GMT", "+00:00"):
        return wall
    return F.convert_timezone(_zone_column(zone), F.lit("UTC"), wall)


CASTS = {
    "int": cast_int,
    "float": cast_float,
    "double": cast_double,
    "timestamp": cast_timestamp,
}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype the named columns in place; every other column is untouched.

    ``types`` maps a column name to one of int, float, double or timestamp.
    All casts land in one projection, so the plan holds a single Project.
    Threads other than the main one have no active session, so the time zone is
    asked of the table's own: in a UTC session, timestamps take half the time.
    """
    unknown = set(types.values()) - set(CASTS)
    if unknown:
        raise ValueError(f"unsupported cast types: {sorted(unknown)}")
    present = {c: t for c, t in types.items() if c in df.columns}
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return df.withColumns({c: cast_timestamp(c, zone) if t == "timestamp" else CASTS[t](F.col(c)) for c, t in present.items()})


def cast_failed(raw: Column | str, kind: str) -> Column:
    """True where a non-NULL raw value is turned NULL by the cast ``kind``."""
    raw = _text(raw)
    return raw.isNotNull() & CASTS[kind](raw).isNull()


def product_volume(length: Column | str, height: Column | str,
                   width: Column | str) -> Column:
    """length × height × width as a 32-bit float, NULL if any factor is."""
    return (_text(length) * _text(height) * _text(width)).cast("float")
