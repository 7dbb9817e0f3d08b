"""Plain-Python versions of the jobs' rules, row by row, for comparison in tests."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NULL_TOKENS = ("NULL", "")


class _Repeated(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def loads_strict(text):
    """Parse JSON keeping decimals exact; raise _Repeated on a repeated key."""
    return json.loads(text, object_pairs_hook=_no_repeats, parse_float=Decimal)


def reason(raw):
    try:
        json.loads(raw)
    except Exception:
        return "invalid_json"
    if not raw.lstrip(" \t\r\n").startswith("{"):
        return "not_object"
    try:
        v = loads_strict(raw)
    except _Repeated:
        return "repeated_key"
    return None if isinstance(v, dict) else "not_object"


_MISSING = object()


def get(doc, path):
    cur = doc
    for p in path.split("."):
        if not isinstance(cur, dict) or p not in cur:
            return _MISSING
        cur = cur[p]
    return cur


def text(doc, path):
    v = get(doc, path)
    if v is _MISSING or v is None:
        return None
    if isinstance(v, bool):
        t = "true" if v else "false"
    elif isinstance(v, (dict, list)):
        t = json.dumps(v, separators=(",", ":"), default=str)
    else:
        t = str(v)
    return None if t in NULL_TOKENS else t


def as_bigint(t):
    if t is None:
        return None
    s = t.strip()
    if re.fullmatch(r"[+-]?\d+", s):
        n = int(s)
        return n if -(2**63) <= n < 2**63 else None
    return None


def as_whole(t):
    if t is None:
        return None
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("1"), rounding=ROUND_HALF_UP)


def as_bool(t):
    if t is None:
        return None
    s = t.strip().lower()
    if s in ("t", "true", "y", "yes", "1"):
        return True
    if s in ("f", "false", "n", "no", "0"):
        return False
    return None


def as_instant(t):
    if t is None:
        return None
    try:
        d = datetime.fromisoformat(t.strip())
    except ValueError:
        return None
    if d.tzinfo is not None:
        d = d.astimezone(timezone.utc).replace(tzinfo=None)
    return d


def card_number(doc):
    v = get(doc, "card.number")
    if isinstance(v, bool) or v is _MISSING or v is None:
        return None
    if isinstance(v, str):
        return None if v in NULL_TOKENS else v
    if isinstance(v, int):
        return str(v)
    return None


def flat_row(source_file, raw, ingested_at):
    doc = loads_strict(raw)
    return (
        source_file,
        as_bigint(text(doc, "element")),
        text(doc, "object"),
        as_bigint(text(doc, "transaction.id")),
        text(doc, "transaction.type"),
        as_whole(text(doc, "transaction.amount")),
        text(doc, "transaction.currency"),
        as_instant(text(doc, "transaction.timestamp")),
        as_bool(text(doc, "transaction.approved")),
        card_number(doc),
        as_bigint(text(doc, "merchant.id")),
        ingested_at,
    )


def flatten(raw_rows):
    return [flat_row(s, r, i) for s, r, i in raw_rows if reason(r) is None]


def land(files):
    """(file_name, body) -> loaded (source_file, pos, parsed element) and reject count."""
    loaded, rejected = [], 0
    for name, body in files:
        try:
            arr = json.loads(body, parse_float=Decimal)
        except Exception:
            rejected += 1
            continue
        if not isinstance(arr, list):
            rejected += 1
            continue
        try:
            strict = loads_strict(body)
        except _Repeated:
            strict = None
        for i, el in enumerate(arr, start=1):
            if not isinstance(el, dict):
                rejected += 1
                continue
            if strict is None:
                # Re-check this element alone for repeated keys.
                if _element_repeats(body, i):
                    rejected += 1
                    continue
            loaded.append((name, i, el))
    return loaded, rejected


def _element_repeats(body, pos):
    """Whether element ``pos`` (1-based) of the array text repeats a key."""

    def hook(pairs):
        keys = [k for k, _ in pairs]
        return {"__rep__": len(keys) != len(set(keys)) or any(isinstance(v, dict) and v.get("__rep__") for _, v in pairs), **dict(pairs)}

    arr = json.loads(body, object_pairs_hook=hook)
    el = arr[pos - 1]
    return bool(isinstance(el, dict) and el.get("__rep__"))
