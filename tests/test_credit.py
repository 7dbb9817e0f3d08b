"""Credit loads against a row-by-row Python version of the table contract."""

import gzip
import json
import os
import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from ledgerline.operators import credit
from ledgerline.plans import credit_jobs
from ledgerline.sources import ndjson
from ledgerline.sources.staging import StagingArea, path_exists

FIELDS = credit.CREDIT_FIELDS
PRECISION = {"decimal(18,2)": 16, "decimal(5,2)": 3, "decimal(10,2)": 8}


def _ts(text):
    try:
        return datetime.fromisoformat(text.strip())
    except ValueError:
        return None


def _value(v, kind, max_len):
    """(converted value, ok) of one JSON value for one field."""
    if kind == "object":
        return (v, True) if isinstance(v, dict) else (None, False)
    if isinstance(v, bool):
        t = "true" if v else "false"
    elif isinstance(v, (dict, list)):
        t = json.dumps(v)
    else:
        t = str(v)
    if kind == "string":
        return (t, True) if len(t) <= max_len else (None, False)
    if kind.startswith("decimal"):
        try:
            d = Decimal(t.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, False
        if abs(d) >= Decimal(10) ** PRECISION[kind]:
            return None, False
        return d, True
    if kind == "bigint":
        return (int(t.strip()), True) if re.fullmatch(r"\s*[+-]?\d+\s*", t) else (None, False)
    if kind == "timestamp_ntz":
        d = _ts(t)
        return (d, d is not None)
    if kind == "date":
        try:
            return date.fromisoformat(t.strip()), True
        except ValueError:
            return None, False
    raise ValueError(kind)


def judge_line(line):
    if re.fullmatch(r"\s*", line):
        return None, None
    try:
        rec = json.loads(line, parse_float=Decimal)
    except Exception:
        return "not_json", None
    if not isinstance(rec, dict):
        return "not_json", None
    required = [f for f, _, _ in FIELDS if f != "last_payment_date"]
    if any(f not in rec for f in required):
        return "missing_key", None
    if any(rec[f] is None for f in required):
        return "null_value", None
    out = {}
    for f, kind, max_len in FIELDS:
        v = rec.get(f)
        if v is None:
            out[f] = None
            continue
        out[f], ok = _value(v, kind, max_len)
        if not ok:
            return "bad_value", None
    return None, out


def feed(folder):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "credit_feed.parquet")).to_pylist()


def expected_rows(folder):
    out, reasons = [], Counter()
    for r in feed(folder):
        why, rec = judge_line(r["line"])
        if why is None and rec is None:
            continue
        if why:
            reasons[why] += 1
        else:
            out.append((r["feed_file"], r["line_no"], rec))
    return out, reasons


def _by_value(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal)):
        return "#" + str(Decimal(v).normalize())
    if isinstance(v, dict):
        return {k: _by_value(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_by_value(x) for x in v]
    return str(v)


def as_key(feed_file, line_no, rec):
    vals = []
    for f, kind, _ in FIELDS:
        v = rec[f]
        if kind == "object" and isinstance(v, str):
            v = json.loads(v, parse_float=Decimal)
        vals.append(_by_value(v))
    return (feed_file, line_no, json.dumps(vals, sort_keys=True))


def spark_keys(rows):
    out = []
    for r in rows:
        d = r.asDict()
        out.append(as_key(d["feed_file"], d["line_no"], d))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_row_load_matches(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want, reasons = expected_rows(folder)
    got = credit_jobs.credit_row_load(spark, data_dir).collect()
    assert spark_keys(got) == Counter(as_key(*w) for w in want)
    summary = {r.reason: r.records for r in credit_jobs.credit_reject_summary(spark, data_dir).collect()}
    assert summary == dict(reasons)


def test_bulk_load_equals_row_load(spark, odd):
    bulk = credit_jobs.credit_bulk_load(spark, odd).collect()
    row = credit_jobs.credit_row_load(spark, odd).collect()
    assert spark_keys(bulk) == spark_keys(row)


def test_latest_per_txid(spark, odd):
    want, _ = expected_rows("odd")
    last = {}
    for f, n, rec in sorted(want, key=lambda w: (w[0], w[1])):
        v = last.get(rec["txid"], (None, 0))[1]
        last[rec["txid"]] = ((rec["payment_status"], rec["days_past_due"], rec["loan_amount"]), v + 1)
    got = {r.txid: ((r.payment_status, r.days_past_due, r.loan_amount), r.versions) for r in credit_jobs.credit_latest_per_txid(spark, odd).collect()}
    assert got == last


def test_staged_batches_load_by_exact_name_and_purge(spark, scratch):
    # Made-up staged record; the second batch names its id column in lower case.
    customer = '{"name": "A", "email": "a@example.com", "dob": "1990-01-01"}'
    row = ("t1", "2026-01-01 10:00:00", "Auto Loan", 1234.505, 3.5, 12, "On Time", 0, "", 10, 20.0, "Travel", customer)
    cols = [f.upper() for f, _, _ in FIELDS]
    good = spark.createDataFrame([row], cols)
    bad = spark.createDataFrame([row], ["txid"] + cols[1:])
    staging = StagingArea(spark, f"{scratch}/stage")
    folder = staging.stage(good.unionByName(good))
    loaded = credit_jobs.load_staged(spark, staging, folder, f"{scratch}/t", f"{scratch}/q", keep=()).collect()
    assert len(loaded) == 2 and loaded[0].loan_amount == Decimal("1234.51") and loaded[0].last_payment_date is None
    assert not path_exists(spark, folder)
    folder2 = staging.stage(bad)
    credit_jobs.load_staged(spark, staging, folder2, f"{scratch}/t", f"{scratch}/q", keep=())
    rejects = spark.read.parquet(f"{scratch}/q").collect()
    assert [(r.reason, r.fields) for r in rejects] == [("null_value", "txid")]
    with pytest.raises(ValueError):
        staging.purge(f"{scratch}/elsewhere")


def test_transit_rules(spark):
    # Made-up transit rows: rate too large, status too long, customer text 'null'.
    cols = [f.upper() for f, _, _ in FIELDS]
    c = '{"email": "x@example.com"}'
    base = ["t", "2026-01-01T00:00:00", "Auto Loan", 10.0, 2.0, 6, "Late", 1, "2025-01-01", 5, 1.0, "Other", c]
    rows = [base, base[:4] + [1234.5] + base[5:], base[:6] + ["x" * 51] + base[7:], base[:12] + ["null"]]
    judged = credit.judge_transit(spark.createDataFrame([tuple(r) for r in rows], cols)).collect()
    assert [r.reason for r in judged] == [None, "bad_value", "bad_value", "null_value"]
    lenient = credit.lenient_transit(spark.createDataFrame([tuple(r) for r in rows], cols)).collect()
    assert [r.interest_rate for r in lenient] == [Decimal("2.00"), None, Decimal("2.00"), Decimal("2.00")]
    assert lenient[3].customer is None and lenient[2].payment_status is None


def test_gzip_feed_reads_like_plain(spark, odd, scratch):
    lines = feed("odd")
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["feed_file"], r["line_no"])):
        by_file.setdefault(r["feed_file"], []).append(r["line"])
    for name, ls in by_file.items():
        for folder, opener in (("gz", lambda p: gzip.open(p + ".gz", "wt", encoding="utf-8")), ("plain", lambda p: open(p, "w", encoding="utf-8"))):
            path = os.path.join(scratch, folder, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with opener(path) as fh:
                fh.write("\n".join(ls))
    gz = Counter(tuple(r) for r in ndjson.read_lines(spark, f"{scratch}/gz").collect())
    plain = Counter(tuple(r) for r in ndjson.read_lines(spark, f"{scratch}/plain").collect())
    want = Counter((r["feed_file"], r["line"]) for r in lines if not re.fullmatch(r"\s*", r["line"]))
    assert gz == plain == want


def test_ndjson_sink_round_trip(spark, odd):
    lines = [json.loads(r.line, parse_float=Decimal) for r in credit_jobs.ndjson_sink(spark, odd).collect()]
    transit = pq.read_table(os.path.join(odd, "credit_transit.parquet")).to_pylist()
    assert len(lines) == len(transit)
    names = sorted(f for f, _, _ in FIELDS)
    assert all(sorted(rec) == names for rec in lines)

    def parsed_customer(text):
        try:
            v = json.loads(text, parse_float=Decimal) if text is not None else None
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    def key(rec):
        return json.dumps(_by_value(rec), sort_keys=True)

    want = Counter(
        key({**{f: Decimal(repr(t[f.upper()])) if isinstance(t[f.upper()], float) else t[f.upper()] for f, _, _ in FIELDS if f != "customer"},
             "customer": parsed_customer(t["CUSTOMER"])})
        for t in transit
    )
    got = Counter(key(rec) for rec in lines)
    assert got == want


def _customer(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_customer_segments_match(spark, odd):
    transit = pq.read_table(os.path.join(odd, "credit_transit.parquet")).to_pylist()
    as_of = date(2027, 1, 16)
    want = {}
    for t in transit:
        c = _customer(t["CUSTOMER"]) or {}
        emp = c.get("employment_status")
        emp = None if emp is None else (emp if isinstance(emp, str) else json.dumps(emp))
        inc = c.get("annual_income")
        try:
            inc = float(inc) if inc is not None and not isinstance(inc, bool) else None
        except (TypeError, ValueError):
            inc = None
        ib = None if inc is None else "<25k" if inc < 25000 else "25k-50k" if inc < 50000 else "50k-100k" if inc < 100000 else "100k-150k" if inc < 150000 else "150k+"
        try:
            dob = date.fromisoformat(c.get("dob")) if isinstance(c.get("dob"), str) else None
        except ValueError:
            dob = None
        if dob is None:
            ab = None
        else:
            age = as_of.year - dob.year - ((as_of.month, as_of.day) < (dob.month, dob.day))
            ab = "<18" if age < 18 else "18-24" if age < 25 else "25-34" if age < 35 else "35-44" if age < 45 else "45-54" if age < 55 else "55-64" if age < 65 else "65+"
        e = want.setdefault((emp, ib, ab), [0, 0.0, 0])
        e[0] += 1
        if t["LOAN_AMOUNT"] is not None:
            e[1] += t["LOAN_AMOUNT"]
            e[2] += 1
    got = {(r.employment_status, r.income_band, r.age_band): (r.loans, r.mean_amount) for r in credit_jobs.customer_segments(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (n, s, c) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None) if c == 0 else abs(got[k][1] - s / c) <= 1e-9 * max(1.0, abs(s / c))


def test_standing_credit_load_is_lenient(spark, odd):
    transit = pq.read_table(os.path.join(odd, "credit_transit.parquet")).to_pylist()
    got = credit_jobs.credit_stream_autoload(spark, odd).collect()
    assert len(got) == len(transit)
    by_batch = Counter(r.batch_file for r in got)
    assert by_batch == Counter(t["batch_file"] for t in transit)
    rate_ok = sum(1 for t in transit if t["INTEREST_RATE"] is not None and abs(t["INTEREST_RATE"]) < 999.995)
    assert sum(1 for r in got if r.interest_rate is not None) == rate_ok
    cust_ok = sum(1 for t in transit if _customer(t["CUSTOMER"]) is not None)
    assert sum(1 for r in got if r.customer is not None) == cust_ok
