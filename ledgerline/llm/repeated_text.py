"""Removal of passages that an earlier document already has.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller doc_id. The question is the one that a longest-previous-factor
array answers: in suffix order, the nearest suffixes of earlier documents on
either side show the longest earlier match. A suffix array of a whole corpus
fits no machine, so it is built where matches can be:

1. Of the 16-byte strings in every 50 bytes, the one with the least hash is
   their anchor. Equal 50-byte strings have equal anchors at the same place.
   Neighbouring strings mostly share an anchor and form one piece.
2. Pieces meet by anchor. A piece that an earlier document has as a whole is
   repeated; one whose anchor no other piece has is new.
3. For pieces that share an anchor but differ, the suffix order of their bytes
   decides about each 50-byte string. An anchor with too many pieces for one
   task, such as a common line in ever other surroundings, is not sorted: the
   earliest document of each of its strings is aggregated instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_batches, session_of, texts_of, written

LENGTH = 50
ANCHOR = 16
#: Strings handled at once, to bound memory for very long texts.
SLICE = 1 << 20
#: Pieces whose bytes are sorted at once. An anchor's pieces stay together, and
#: one with more than this is not sorted.
SORTED_PIECES = 20_000
#: One document in so many is looked at for common anchors, and an anchor is
#: common if one in ``COMMON`` of these has it, and ``LEAST_SEEN`` at least.
SAMPLED, COMMON, LEAST_SEEN = 64, 100, 8
_ODD = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(SLICE + LENGTH, _ODD, np.uint64))
_INVERSES = np.cumprod(np.full(SLICE + LENGTH, pow(_ODD, -1, 1 << 64), np.uint64))


def pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, piece hash, first string, number of strings) of each piece of a text."""
    found = []
    for first in range(0, max(0, len(data) - LENGTH + 1), SLICE):
        part = data[first : first + SLICE + LENGTH - 1]
        key = part.astype(np.uint64) + np.uint64(1)
        for reach in (1, 2, 4, 8):
            key = key[:-reach] * np.uint64(_ODD + 2 * reach) + key[reach:]
            key ^= key >> np.uint64(31)
        # The lowest bits give the place, so that the leftmost of equals wins.
        least = (key & np.uint64(-(1 << 24) & (1 << 64) - 1)) + np.arange(len(key), dtype=np.uint64)
        for reach in (1, 2, 4, 8, 16, LENGTH - ANCHOR + 1 - 32):
            least = np.minimum(least[:-reach], least[reach:])
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        ends = np.append(starts[1:], len(least)) + LENGTH - ANCHOR
        total = np.append(np.uint64(0), np.cumsum(key * _POWERS[: len(key)]))
        whole = (total[ends] - total[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64)
        anchors = key[(least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)]
        found.append((anchors.view(np.int64), whole.view(np.int64), starts + first, np.diff(np.append(starts, len(least)))))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*found))


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors that a large share of the documents has, in order.

    They only decide which way pieces take, so a sample is enough.
    """
    sample = docs.where(F.pmod(F.xxhash64("place"), F.lit(SAMPLED)) == 0)
    least = max(LEAST_SEEN, sample.count() // COMMON)
    seen = find_pieces(sample, np.zeros(0, np.int64)).where("state = 0").groupBy("anchor").count()
    return np.array(sorted(row.anchor for row in seen.where(F.col("count") >= least).collect()), np.int64)


def find_pieces(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(anchor, piece, place, at, strings, state) of every text's pieces.

    ``place`` orders the documents. Of equal pieces in one batch only the
    earliest document's can be new, so the others are known to be repeated at
    once (state 1). They travel under their own place, which leaves few rows for
    a passage that a large share of the corpus has. Pieces with a ``common``
    anchor (state 2) travel under their own hash, so that they spread.
    """

    def start():
        def run(batch):
            places = batch.column("place").to_numpy()
            parts = [pieces(np.frombuffer(text.encode(), np.uint8)) for text in batch.column("text").to_pylist()]
            place = np.repeat(places, [len(part[0]) for part in parts])
            anchor, piece, at, strings = (np.concatenate(column) for column in zip(*parts))
            order = np.lexsort((place, piece, anchor))
            new = np.append(True, (np.diff(anchor[order]) != 0) | (np.diff(piece[order]) != 0))[: len(order)]
            first = np.empty_like(place)
            first[order] = place[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            state = np.where(place > first, 1, np.where(np.isin(anchor, common), 2, 0))
            return {
                "anchor": np.choose(state, [anchor, place, piece]),
                "piece": piece,
                "place": place,
                "at": at,
                "strings": strings,
                "state": state,
            }

        return run

    schema = "anchor long, piece long, place long, at int, strings int, state int"
    return map_batches(docs.select("place", "text"), start, schema)


def judged(found: DataFrame) -> DataFrame:
    """(place, at, strings, repeated, anchor) of the pieces that are repeated or may be so in part.

    Those that may be so in part have an anchor if its pieces can be sorted together.
    """
    same, near = Window.partitionBy("anchor", "piece"), Window.partitionBy("anchor")
    differ = (F.min("piece").over(near) != F.max("piece").over(near)) & (F.min("place").over(near) != F.max("place").over(near))
    repeated = (F.col("state") == 1) | (F.col("place") > F.min("place").over(same))
    common = F.col("state") == 2
    sortable = ~common & (F.count("*").over(near) <= SORTED_PIECES)
    return (
        found.select("place", "at", "strings", "anchor", repeated.alias("repeated"), (common | differ).alias("open"), sortable.alias("sortable"))
        .where("repeated OR open")
        .select("place", "at", "strings", "repeated", F.when(~F.col("repeated") & F.col("sortable"), F.col("anchor")).alias("anchor"))
    )


def repeated_strings(parts: list[bytes], places: np.ndarray) -> np.ndarray:
    """Whether the string at each byte of the joined parts is in a part with a smaller place.

    Strings whose hash no other has match nothing. The others are put into
    suffix order, as far as their length, eight bytes at a time. Equal strings
    are then neighbours, and the earliest match of one lies among them.
    """
    sizes = np.array(list(map(len, parts)))
    data = np.frombuffer(b"".join(parts) + bytes(LENGTH), np.uint8).astype(np.uint64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.flatnonzero(np.arange(len(ends)) + LENGTH <= ends)
    for reach in (1, 2, 4):
        data = (data[:-reach] << np.uint64(8 * reach)) | data[reach:]
    columns = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    mixed = np.zeros(len(starts), np.uint64)
    for column in columns:
        mixed = (mixed ^ data[starts + column]) * np.uint64(_ODD)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    same = mixed[order][1:] == mixed[order][:-1]
    starts = starts[order[np.append(same, False) | np.append(False, same)]]
    repeated = np.zeros(len(ends), bool)
    if len(starts):
        starts = starts[np.lexsort([data[starts + column] for column in reversed(columns)])]
        differ = np.any([np.diff(data[starts + column]) != 0 for column in columns], axis=0)
        new = np.flatnonzero(np.append(True, differ))
        place = places[np.searchsorted(np.cumsum(sizes), starts, side="right")]
        earliest = np.repeat(np.minimum.reduceat(place, new), np.diff(np.append(new, len(starts))))
        repeated[starts] = place > earliest
    return repeated


def settle(open_pieces: DataFrame) -> DataFrame:
    """(place, at, strings) of the repeated strings in pieces that share an anchor: (anchor, place, at, bytes)."""
    schema = "place long, at int, strings int"
    columns = pa.schema([("place", pa.int64()), ("at", pa.int32()), ("strings", pa.int32())])

    def decide(table: pa.Table) -> pa.RecordBatch:
        parts = table.column("bytes").to_pylist()
        places, at = table.column("place").to_numpy(), table.column("at").to_numpy()
        repeated = repeated_strings(parts, places)
        # A piece's last bytes start no string, so runs end within it.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
        first, last = edges[::2], edges[1::2]
        offsets = np.cumsum([0, *map(len, parts)])
        part = np.searchsorted(offsets, first, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [
                pa.array(places[part]),
                pa.array((at[part] + first - offsets[part]).astype(np.int32)),
                pa.array((last - first).astype(np.int32)),
            ],
            schema=columns,
        )

    def run(batches):
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= SORTED_PIECES:
                table = pa.Table.from_batches(waiting)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield decide(table.slice(0, whole))
                waiting, rows = table.slice(whole).to_batches(), rows - whole
        if rows:
            yield decide(pa.Table.from_batches(waiting))

    return open_pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, schema)


def settle_by_string(open_pieces: DataFrame) -> DataFrame:
    """What ``settle`` returns, one string a row, however many pieces share an anchor."""
    steps = F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH))
    strings = open_pieces.select("place", "at", "bytes", steps.alias("step")).select(
        "place", (F.col("at") + F.col("step")).alias("at"), F.substring("bytes", F.col("step") + 1, LENGTH).alias("string")
    )
    earliest = strings.groupBy("string").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    return strings.join(earliest, "string").where("place > first").select("place", "at", F.lit(1).alias("strings"))


def compressed(docs: DataFrame) -> DataFrame:
    """(place, doc_id, packed): the texts made small for the way to another task."""

    def start():
        compress = zstandard.ZstdCompressor(level=1).compress
        return lambda batch: {
            "place": batch.column("place"),
            "doc_id": batch.column("doc_id"),
            "packed": [compress(text.encode()) for text in batch.column("text").to_pylist()],
        }

    return map_batches(docs, start, "place long, doc_id long, packed binary")


def unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def marked_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The compressed texts, and (place, marks) with the repeated strings' first places and numbers."""
    session_of(docs)
    unnamed = F.shiftright(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(1 << 62))
    placed = texts_of(docs.withColumn("place", F.coalesce("doc_id", F.abs(unnamed))), "place", "doc_id")
    marks = written(judged(find_pieces(placed, common_anchors(placed))), "repeated-pieces")
    wanted = marks.where("NOT repeated").groupBy("place").agg(F.collect_list(F.struct("anchor", "at", "strings")).alias("open"))
    packed = compressed(placed)

    def start():
        def run(batch):
            out = {"anchor": [], "place": [], "at": [], "bytes": []}
            for place, text, wanted in zip(*(batch.column(name).to_pylist() for name in ("place", "packed", "open"))):
                data = unpacked(text)
                for piece in wanted:
                    out["anchor"].append(piece["anchor"])
                    out["place"].append(place)
                    out["at"].append(piece["at"])
                    out["bytes"].append(data[piece["at"] : piece["at"] + piece["strings"] + LENGTH - 1])
            return out

        return run

    rows = packed.select("place", "packed").join(wanted, "place")
    parts = written(map_batches(rows, start, "anchor long, place long, at int, bytes binary"), "open-pieces")
    settled = settle(parts.where("anchor IS NOT NULL")).union(settle_by_string(parts.where("anchor IS NULL")))
    every = marks.where("repeated").select("place", "at", "strings").union(settled)
    return packed, every.groupBy("place").agg(F.collect_list(F.struct("at", "strings")).alias("marks"))


def without_repeats(data: bytes, marks: list[dict]) -> tuple[bytes, int]:
    """What stays of the bytes, and the number of separate spans that go."""
    edges = np.zeros(len(data) + 1, np.int64)
    at = np.array([mark["at"] for mark in marks], np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + np.array([mark["strings"] for mark in marks], np.int64) + LENGTH - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), spans


def removal_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row of ``docs``.

    ``doc_id`` names a document; whole repeated rows count as one. Rows without
    doc_id come after all others, in an order that depends on their text. NULL
    texts are empty.
    """
    packed, marks = marked_documents(docs)

    def start():
        def run(batch):
            names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
            out: dict[str, list] = {name: [] for name in names}
            for doc_id, text, marks in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "packed", "marks"))):
                data = unpacked(text)
                kept, spans = without_repeats(data, marks or [])
                values = (doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
                for name, value in zip(names, values, strict=True):
                    out[name].append(value)
            return out

        return run

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_batches(packed.join(marks, "place", "left"), start, schema)
