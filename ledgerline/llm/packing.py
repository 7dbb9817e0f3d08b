"""Packing documents into sequences of fixed length with little padding.

A document gives as many full sequences as it fills. What is left of it is cut
once more, into a piece whose length is a multiple of a step and a short
tail, so all pieces have one of fewer than a hundred lengths. How many pieces
of each length there are is all that the packing needs to know: it is a
cutting-stock problem.

A linear program chooses how often to use each pattern, a set of lengths that
fits a sequence. Its patterns are generated as needed: dynamic programming for
the knapsack problem finds the pattern worth most at the program's current
prices. Rounded-down patterns are given to the pieces by their rank within
their length; the few pieces left over fill sequences greedily, longest first.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_batches, session_of, texts_of, written
from ledgerline.llm.tokens import encoder_of

SEQUENCE = 2048
STEP = 64
#: Ranks are counted in this many groups per length.
RANK_GROUPS = 1024


def cuts(tokens: int, sequence: int = SEQUENCE, step: int = STEP) -> list[int]:
    """Lengths of a document's pieces, in order."""
    full, rest = divmod(tokens, sequence)
    return [*[sequence] * full, *(n for n in (rest - rest % step, rest % step) if n)]


def best_pattern(lengths: np.ndarray, prices: np.ndarray, sequence: int) -> np.ndarray:
    """How many pieces of each length to take so that they fit and are worth most."""
    worth, choice = np.zeros(sequence + 1), np.full(sequence + 1, -1)
    for size in range(int(lengths.min()), sequence + 1):
        fits = np.searchsorted(lengths, size, side="right")
        gain = worth[size - lengths[:fits]] + prices[:fits]
        best = gain.argmax()
        if gain[best] > worth[size - 1]:
            worth[size], choice[size] = gain[best], best
        else:
            worth[size] = worth[size - 1]
    pattern, size = np.zeros(len(lengths)), sequence
    while size >= lengths[0]:
        if choice[size] < 0:
            size -= 1
        else:
            pattern[choice[size]] += 1
            size -= lengths[choice[size]]
    return pattern


def plan(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (how many sequences, pieces of each length in one) that use every piece once."""
    lengths = np.array(sorted(counts))
    if not len(lengths):
        return []
    wanted = np.array([counts[n] for n in lengths.tolist()], dtype=np.float64)
    basis = np.diag(sequence // lengths).astype(np.float64)
    for _ in range(20 * len(lengths)):
        uses = np.linalg.solve(basis, wanted)
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        pattern = best_pattern(lengths, prices, sequence)
        if prices @ pattern <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = pattern
    uses = np.floor(np.maximum(0, np.linalg.solve(basis, wanted)) + 1e-6).astype(int)
    patterns, left = [], wanted.astype(int)
    for column, times in zip(basis.T.astype(int), uses.tolist(), strict=True):
        used = column > 0
        times = min(times, int((left[used] // column[used]).min()))
        if times:
            patterns.append((times, dict(zip(lengths[used].tolist(), column[used].tolist()))))
            left -= times * column
    while left.any():
        own, space = {}, sequence
        for at in range(len(lengths) - 1, -1, -1):
            if n := min(int(left[at]), space // int(lengths[at])):
                own[int(lengths[at])] = n
                left[at] -= n
                space -= n * int(lengths[at])
        patterns.append((1, own))
    return patterns


def slots(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go by rank: (length, first rank, rank behind the last, pieces a sequence, first sequence, offset)."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first = rank.get(length, 0)
            rank[length] = first + times * copies
            rows.append((length, first, rank[length], copies, sequence, offset))
            offset += length * copies
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of every piece of every text."""

    def start():
        encoder = encoder_of(tokenizer)

        def run(batch):
            out = {"doc_id": [], "start": [], "length": [], "ids_crc32": [], "doc_tokens": []}
            texts = batch.column("text").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                at = 0
                for length in cuts(len(ids) // 4):
                    out["doc_id"].append(doc_id)
                    out["start"].append(at)
                    out["length"].append(length)
                    out["ids_crc32"].append(zlib.crc32(ids[4 * at : 4 * (at + length)]))
                    out["doc_tokens"].append(len(ids) // 4)
                    at += length
            return out

        return run

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return map_batches(texts_of(docs, "doc_id"), start, schema)


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every text with its ``sequence_id`` and ``offset`` there.

    NULL and empty texts have the end id only. Pieces of repeated rows are
    packed like others.
    """
    spark = session_of(docs)
    pieces = written(token_pieces(docs, tokenizer), "token-pieces")
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_GROUPS)).alias("group")
    sizes = written(pieces.groupBy("length", group).count(), "piece-counts")
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        slots(plan(counts)),
        "slot_length long, first long, behind long, copies long, first_sequence long, first_offset long",
    )
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    offsets = sizes.select("length", "group", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = pieces.select("*", group).withColumn("own", own).join(offsets, ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("own"))
    # The places number at most a few for each length and pattern.
    at = F.col("rank") - F.col("first")
    return ranked.join(
        F.broadcast(places), (F.col("length") == F.col("slot_length")) & F.expr("rank >= first AND rank < behind")
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(at / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + at % F.col("copies") * F.col("length")).alias("offset"),
    )
