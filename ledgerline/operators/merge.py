"""Merging flat card rows into the curated table.

Parquet files cannot be updated in place, so a merge returns the whole new
table and the caller writes it as a new version.

Plan shape, chosen for very large targets with hot keys:

* One winner per incoming id is picked with ``max(struct(order key, payload))``,
  a hash aggregate that reduces every task's rows before the shuffle, so an id
  repeated millions of times costs one row per task.
* The target joins the winners with a left outer join. Ids that hold a large
  share of its rows are found first and spread over many tasks
  (``operators.frequent``); so are those of the incoming rows in an
  insert-only merge.
* Rows with a NULL id never match; they are routed around the join instead of
  piling into one NULL-key partition.
* New ids are the winners with no match among the target's distinct ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.frequent import join_by_key
from ledgerline.schemas import CARD_PAYLOAD_COLUMNS, CARD_TXN_COLUMNS

ID = "transaction_id"

# Hidden state columns kept only by the stream consumer, so that the outcome does
# not depend on how rows are cut into micro-batches.
WIN_KEY = "_win"
FIRST = "_first"

_W = "_w"


def order_key() -> Column:
    """The order that picks the winning row of an id: greatest wins, NULL lowest.

    (ingested_at, transaction_ts, source_file, element); struct comparison puts
    NULL fields first, which makes a NULL transaction time the lowest.
    """
    return F.struct(
        F.col("ingested_at").alias("ingested_at"),
        F.col("transaction_ts").alias("transaction_ts"),
        F.col("source_file").alias("source_file"),
        F.col("element").alias("element"),
    )


def _as_of(as_of: datetime | Column | str) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def winners(flat: DataFrame) -> DataFrame:
    """Per non-null id: its winning payload, winning key and earliest row's key and file."""
    key = order_key()
    payload = [F.col(c).alias(c) for c in CARD_PAYLOAD_COLUMNS]
    return (
        flat.filter(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            F.max(F.struct(key.alias("k"), F.col("source_file").alias("source_file"), *payload)).alias(_W),
            F.min(F.struct(key.alias("k"), F.col("source_file").alias("source_file"))).alias(FIRST),
        )
    )


# Types of the hidden state columns.
WIN_TYPE = "struct<ingested_at:timestamp,transaction_ts:timestamp,source_file:string,element:bigint>"
FIRST_TYPE = f"struct<k:{WIN_TYPE},source_file:string>"


def _with_state(target: DataFrame) -> DataFrame:
    out = target
    if WIN_KEY not in target.columns:
        out = out.withColumn(WIN_KEY, F.lit(None).cast(WIN_TYPE))
    if FIRST not in target.columns:
        out = out.withColumn(FIRST, F.lit(None).cast(FIRST_TYPE))
    return out


def upsert(
    target: DataFrame,
    flat: DataFrame,
    as_of: datetime | Column | str,
    insert_source: str = "winner",
    keep_state: bool = False,
) -> DataFrame:
    """Merge flat card rows into ``target`` by transaction id.

    Matched target rows take the winner's payload (NULLs and older values
    included), keep their own ``source_file`` and get ``loaded_at = as_of``.
    Ids missing from the target insert one row with the winner's payload; its
    ``source_file`` is the winner's (``insert_source='winner'``) or that of the
    id's earliest row (``'earliest'``). Flat rows with a NULL id are all
    inserted. Other target rows are unchanged.

    With ``keep_state`` the result carries the hidden winner key and earliest
    row, and a later call only lets a greater winner overwrite a row: applying
    batches one by one then gives the same table as one merge of all of them.
    """
    if insert_source not in ("winner", "earliest"):
        raise ValueError("insert_source must be 'winner' or 'earliest'")
    loaded_at = _as_of(as_of)
    state = _with_state(target)
    w = winners(flat)

    keyed = state.filter(F.col(ID).isNotNull())
    unkeyed = state.filter(F.col(ID).isNull())

    # The target's earliest-row state is renamed so that it does not clash with the winners'.
    joined = join_by_key(keyed.withColumnRenamed(FIRST, f"{FIRST}_t"), w, ID, "left")
    take = F.col(_W).isNotNull() & (F.col(WIN_KEY).isNull() | (F.col(f"{_W}.k") > F.col(WIN_KEY)))
    earlier_first = (
        F.col(f"{FIRST}_t").isNotNull()
        & F.col(FIRST).isNotNull()
        & (F.col(f"{FIRST}.k") < F.col(f"{FIRST}_t.k"))
    )
    cols = {}
    for c in CARD_PAYLOAD_COLUMNS:
        cols[c] = F.when(take, F.col(f"{_W}.{c}")).otherwise(F.col(c))
    cols["source_file"] = F.when(earlier_first, F.col(f"{FIRST}.source_file")).otherwise(F.col("source_file"))
    cols["loaded_at"] = F.when(take, loaded_at).otherwise(F.col("loaded_at"))
    cols[WIN_KEY] = F.when(take, F.col(f"{_W}.k")).otherwise(F.col(WIN_KEY))
    cols[FIRST] = F.when(earlier_first, F.col(FIRST)).otherwise(F.col(f"{FIRST}_t"))
    updated = joined.select(F.col(ID), *[v.alias(k) for k, v in cols.items()])

    # A left join with a presence flag, not an anti join: an anti join would be
    # pushed beneath the winners' aggregate and compute it a second time, while
    # this shape reuses the winners' shuffle.
    target_ids = keyed.select(ID).distinct().withColumn("_present", F.lit(True))
    new_ids = w.join(target_ids, ID, "left").filter(F.col("_present").isNull())
    source = F.col(f"{_W}.source_file") if insert_source == "winner" else F.col(f"{FIRST}.source_file")
    inserted = new_ids.select(
        F.col(ID),
        *[F.col(f"{_W}.{c}").alias(c) for c in CARD_PAYLOAD_COLUMNS],
        source.alias("source_file"),
        loaded_at.alias("loaded_at"),
        F.col(f"{_W}.k").alias(WIN_KEY),
        F.when(F.lit(insert_source == "earliest"), F.col(FIRST)).alias(FIRST),
    )

    null_rows = _with_state(
        flat.filter(F.col(ID).isNull()).select(
            *[c for c in CARD_TXN_COLUMNS if c != "loaded_at"], loaded_at.alias("loaded_at")
        )
    )

    out_cols = CARD_TXN_COLUMNS + ([WIN_KEY, FIRST] if keep_state else [])
    parts = [updated, inserted, unkeyed, null_rows]
    result = parts[0].select(*out_cols)
    for p in parts[1:]:
        result = result.unionByName(p.select(*out_cols))
    return result


def insert_missing(target: DataFrame, flat: DataFrame, as_of: datetime | Column | str) -> DataFrame:
    """Insert-only merge: target rows unchanged plus every flat row whose id is NULL or new.

    Duplicates among the inserted rows are all kept; nothing is updated.
    """
    return target.select(*CARD_TXN_COLUMNS).unionByName(inserts_for_missing(target, flat, as_of))


def inserts_for_missing(target: DataFrame, flat: DataFrame, as_of: datetime | Column | str) -> DataFrame:
    """Only the rows that :func:`insert_missing` adds, shaped as curated rows."""
    loaded_at = _as_of(as_of)
    payload = [c for c in CARD_TXN_COLUMNS if c != "loaded_at"]
    target_ids = target.filter(F.col(ID).isNotNull()).select(ID).distinct()
    keyed = join_by_key(flat.filter(F.col(ID).isNotNull()), target_ids, ID, "left_anti")
    unkeyed = flat.filter(F.col(ID).isNull())
    return keyed.select(*payload, loaded_at.alias("loaded_at")).unionByName(
        unkeyed.select(*payload, loaded_at.alias("loaded_at"))
    )


def drift(target: DataFrame, flat: DataFrame) -> DataFrame:
    """Per payload field, how many target rows differ from their id's winner among ``flat``.

    ``lost`` counts those that are NULL where the winner has a value. All
    fields are compared in one pass. After :func:`upsert` none differs.
    """
    compared = join_by_key(target.filter(F.col(ID).isNotNull()), winners(flat).select(ID, _W), ID, "inner")
    counts = [
        F.struct(
            F.lit(c).alias("field"),
            F.count(F.lit(1)).alias("compared"),
            F.count_if(~F.col(c).eqNullSafe(F.col(f"{_W}.{c}"))).alias("differing"),
            F.count_if(F.col(c).isNull() & F.col(f"{_W}.{c}").isNotNull()).alias("lost"),
        )
        for c in CARD_PAYLOAD_COLUMNS
    ]
    return compared.agg(F.array(*counts).alias("fields")).select(F.inline("fields"))
