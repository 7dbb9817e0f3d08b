"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal


def norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return v
    if isinstance(v, Decimal):
        return v
    return v


def rows_equal(a, b, ordered=False, rel=1e-9):
    a = [tuple(norm(x) for x in r) for r in a]
    b = [tuple(norm(x) for x in r) for r in b]
    if not ordered:
        a = sorted(a, key=lambda r: repr([("~" if x is None else repr(round(x, 6) if isinstance(x, float) else x)) for x in r]))
        b = sorted(b, key=lambda r: repr([("~" if x is None else repr(round(x, 6) if isinstance(x, float) else x)) for x in r]))
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} != {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
