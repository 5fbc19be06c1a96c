"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rounded(row: tuple) -> tuple:
    return tuple(round(v, 9) if isinstance(v, float) else _rounded(v) if isinstance(v, tuple)
                 else v for v in row)


def _key(row: Sequence) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "", round(v, 6)))
        elif v is None:
            out.append((0, "", 0))
        else:
            out.append((2, repr(v), 0))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence],
              rel: float = 1e-6, abs_: float = 1e-6) -> tuple[bool, str]:
    """True when both hold the same rows in any order (floats within tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if Counter(map(_rounded, a)) == Counter(map(_rounded, e)):
        return True, ""
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_) for p, q in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
