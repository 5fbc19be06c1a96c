"""Text normalisation used by reports that group on messy labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """Without white space at either end, tabs and line breaks included."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def normalize_zip(col: Column | str) -> Column:
    """Trim a zip prefix and left-pad 1 to 5 digits with '0' to five digits
    ('1037' becomes '01037'); other text stays as trimmed, NULL stays NULL."""
    t = trimmed(col)
    return F.when(t.rlike(r"^[0-9]{1,5}$"), F.lpad(t, 5, "0")).otherwise(t)


def normalize_payment_type(col: Column | str) -> Column:
    """Trim, lower-case and join inner blanks with '_' ('Credit card ' → credit_card)."""
    return F.regexp_replace(F.lower(trimmed(col)), r"\s+", "_")


def normalize_status(col: Column | str) -> Column:
    """Trim white space and lower-case an order status."""
    return F.lower(trimmed(col))
