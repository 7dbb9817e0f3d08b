"""Property tests of the merge on random made-up rows: equal to a row-by-row merge, and idempotent."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_merge import brute_upsert
from ledgerline.operators import merge
from ledgerline.schemas import CARD_TXN

AS_OF = datetime(2027, 1, 16)
FLAT_DDL = (
    "source_file string, element bigint, object_type string, transaction_id bigint, transaction_type string, "
    "amount decimal(38,0), currency string, transaction_ts timestamp, approved boolean, card_number string, "
    "merchant_id bigint, ingested_at timestamp"
)

ids = st.one_of(st.none(), st.integers(1, 6))
times = st.one_of(st.none(), st.integers(0, 3).map(lambda d: datetime(2026, 1, 1) + timedelta(days=d)))
amounts = st.one_of(st.none(), st.integers(-5, 20).map(Decimal))

# Made-up curated rows and flat rows; small value ranges force repeated ids and ties.
target_rows = st.lists(
    st.tuples(ids, st.sampled_from(["PURCHASE", "REFUND"]), amounts, times, st.sampled_from(["old1", "old2"])),
    max_size=6,
)
flat_rows = st.lists(
    st.tuples(ids, st.integers(0, 2), st.sampled_from(["f1", "f2"]), amounts, times, st.integers(0, 2)),
    max_size=8,
)


def _target(rows):
    return [
        (i, t, a, "USD", ts, True, "1111", 7, src, datetime(2026, 6, 1))
        for i, t, a, ts, src in rows
    ]


def _flat(rows):
    # Element numbers are unique, so no two rows tie on the whole order key:
    # the winner among fully tied rows is left open by the merge rule.
    return [
        (src, n, "basic-card", i, "PURCHASE", a, "USD", ts, True, "2222", 8, datetime(2026, 2, 1) + timedelta(hours=load))
        for n, (i, _, src, a, ts, load) in enumerate(rows)
    ]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target_rows, flat_rows)
def test_upsert_matches_row_by_row_and_is_idempotent(spark, t_rows, f_rows):
    target = _target(t_rows)
    flat = _flat(f_rows)
    t_df = spark.createDataFrame(target, CARD_TXN)
    f_df = spark.createDataFrame(flat, FLAT_DDL)
    got = merge.upsert(t_df, f_df, AS_OF).collect()
    t_dicts = [dict(zip([f.name for f in CARD_TXN.fields], r)) for r in target]
    want = brute_upsert(t_dicts, flat, AS_OF, "winner")
    assert Counter(tuple(r) for r in got) == Counter(want)
    again = merge.upsert(spark.createDataFrame(got, CARD_TXN), f_df, AS_OF).collect()
    keyed = lambda rows: Counter(tuple(r) for r in rows if r[0] is not None)
    assert keyed(again) == keyed(got)
