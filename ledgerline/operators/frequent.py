"""Joins to a table with one row per key, for keys that may hold most of the rows.

A shuffle sends all rows of a key to one task. Here the frequent keys of the
large side are found first. Their rows are cut into pieces of a bounded share
of all rows, and each piece meets its own copy of the key's row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of all rows above which a key is cut into pieces of about this share.
#: It also bounds how many keys there can be: their list is broadcast.
SHARE = 0.001
#: Pieces are never made smaller than this many rows.
LEAST_ROWS = 1000

_PIECE, _PIECES = "_piece", "_pieces"


def frequent_keys(rows: DataFrame, key: str, share: float = SHARE) -> dict[int, int]:
    """The keys with more than a piece's rows, each with the number of pieces to cut it into.

    One pass over the key column with a sketch of fixed size; at most
    ``1 / share`` keys come to the driver.
    """
    most = int(1 / share)
    found = rows.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {most}, {20 * most})").alias("top"), F.count(key).alias("n")
    ).first()
    piece = max(share * found.n, LEAST_ROWS)
    return {top["item"]: math.ceil(top["count"] / piece) for top in found.top or [] if top["count"] > piece}


def join_by_key(rows: DataFrame, per_key: DataFrame, key: str, how: str, share: float = SHARE) -> DataFrame:
    """``rows`` joined to ``per_key``, which has at most one row for each key.

    ``how`` is ``inner``, ``left`` or ``left_anti``. The result is that of a
    plain join, whatever the keys' frequencies.
    """
    pieces = frequent_keys(rows, key, share)
    if not pieces:
        return rows.join(per_key, key, how)
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, {_PIECES} int"
    cut = F.broadcast(rows.sparkSession.createDataFrame(list(pieces.items()), schema))
    # The scanning task and the row's values choose the piece, so a task that runs again chooses the same.
    chosen = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(f"`{c}`") for c in rows.columns]), F.coalesce(_PIECES, F.lit(1)))
    left = rows.join(cut, key, "left").withColumn(_PIECE, chosen.cast("int")).drop(_PIECES)
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(_PIECES, F.lit(1)) - 1))
    right = per_key.join(cut, key, "left").withColumn(_PIECE, copies).drop(_PIECES)
    return left.join(right, [key, _PIECE], how).drop(_PIECE)
