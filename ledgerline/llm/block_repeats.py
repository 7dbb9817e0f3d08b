"""Removal of passages of words that an earlier document already has.

A word goes if it lies in a window of 13 words that also starts in a document
with a smaller doc_id. Such windows are found from fixed blocks:

1. Every text is cut into non-overlapping blocks of 7 words, and these are
   indexed. A window of 13 words holds a whole block of any text that has it,
   wherever that text's blocks begin.
2. The 7 words from every word on are looked up in the index.
3. Each hit is extended to the windows of 13 words around it, and these are
   compared among all hits. Neighbouring windows that an earlier document has
   make up a maximal repeat.

Texts are handled in chunks of some megabytes. A chunk sends each distinct
hash once, in one row for each bucket of hashes, and gets one bit for each
back. So a passage that a third of all documents share is one hash a chunk,
and no pair of documents is ever listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_batches, session_of, written
from ledgerline.llm.words import Words, utf8
from ledgerline.session import new_workspace

WINDOW = 13
#: A window of 13 words holds a whole block at every offset.
BLOCK = (WINDOW + 1) // 2
#: Bytes of text in one chunk; a longer text has its own.
CHUNK_BYTES = 4 << 20
#: Hashes that one bucket gets on average.
BUCKET_HASHES = 1 << 20
_LAST = np.iinfo(np.int64).max
_OTHER_FACTOR = 0xD6E8FEB86659FD93


def planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the second bytes and so on, which compress better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    """The values of joined :func:`planes`."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def write_chunks(docs: DataFrame) -> DataFrame:
    """(chunk, doc_ids, packed, words): the documents in compressed chunks.

    The table is bucketed by chunk, so that answers travel to the texts and
    not the other way round.
    """
    spark = session_of(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, texts = TaskContext.get().partitionId() << 32, [], []

        def row() -> pa.RecordBatch:
            sizes = np.array(list(map(len, texts)), "<u4").tobytes()
            packed = zstandard.ZstdCompressor(level=3).compress(sizes + b"".join(texts))
            words = int(Words.of(texts).sizes.sum())
            return pa.RecordBatch.from_pydict(
                {"chunk": [chunk], "doc_ids": pa.array([ids], pa.list_(pa.int64())), "packed": [packed], "words": [words]}
            )

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True):
                if texts and size + len(text) > CHUNK_BYTES:
                    yield row()
                    chunk, ids, texts, size = chunk + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield row()

    chunks = docs.select("doc_id", "text").mapInArrow(run, "chunk long, doc_ids array<long>, packed binary, words long")
    name = f"text_chunks_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_workspace(spark, "text-chunks")
    chunks.write.bucketBy(parts, "chunk").option("path", path).option("compression", "none").saveAsTable(name)
    table = spark.table(name)
    # Only the name goes: the files are in the work folder, and ``table`` knows them.
    spark.sql(f"DROP TABLE {name}")
    return table


def unpacked(doc_ids: list[int | None], packed: bytes) -> tuple[Words, np.ndarray]:
    """A chunk's words, and each document's place in the order; those without doc_id share the last one."""
    data, head = zstandard.ZstdDecompressor().decompress(packed), 4 * len(doc_ids)
    stops = head + np.cumsum(np.frombuffer(data[:head], "<u4"), dtype=np.int64)
    texts = [data[a:b] for a, b in zip([head, *stops.tolist()], stops.tolist())]
    return Words.of(texts), np.array([_LAST if doc_id is None else doc_id for doc_id in doc_ids], np.int64)


class Sent:
    """Distinct hashes of a chunk in the order in which they are sent, bucket by bucket.

    A chunk always gives the same ones, so one bit for each is enough as an
    answer.
    """

    def __init__(self, keys: np.ndarray, buckets: np.ndarray, count: int, *order: np.ndarray):
        self.order = np.lexsort([*order, keys, buckets])
        keys, buckets = keys[self.order], buckets[self.order]
        new = np.append(True, (np.diff(keys) != 0) | (np.diff(buckets) != 0))[: len(keys)]
        self.first = np.flatnonzero(new)
        #: For each hash in ``order``, which of the distinct ones it is.
        self.number = np.cumsum(new) - 1
        self.keys = keys[self.first]
        self.edges = np.searchsorted(buckets[self.first], np.arange(count + 1))

    def answered(self, answers: list[dict]) -> np.ndarray:
        """For each hash, as given, whether its bit is set in the answers."""
        bits = np.zeros(len(self.first), bool)
        for one in answers or []:
            first, behind = self.edges[one["bucket"] : one["bucket"] + 2]
            bits[first:behind] = np.unpackbits(np.frombuffer(one["bits"], np.uint8), count=behind - first)
        found = np.zeros(len(self.order), bool)
        found[self.order] = bits[self.number]
        return found


def block_hashes(words: Words, count: int) -> tuple[np.ndarray, Sent, np.ndarray]:
    """(first words, what is sent, 32-bit rows): the hashes of 7 words from every word on.

    A row has 30 bits of the hash; then whether the chunk has it more than once,
    and whether it is an indexed block.
    """
    starts = np.flatnonzero(words.room >= BLOCK)
    hashes = words.windows(BLOCK)[starts]
    sent = Sent(hashes >> np.uint64(34), hashes % np.uint64(count), count)
    place = np.arange(len(words.starts)) - (np.cumsum(words.sizes) - words.sizes)[words.text]
    block = (place[starts] % BLOCK == 0)[sent.order]
    if not len(starts):
        return starts, sent, np.zeros(0, np.uint32)
    several = np.diff(np.append(sent.first, len(starts))) > 1
    flags = 2 * several + np.logical_or.reduceat(block, sent.first)
    return starts, sent, (sent.keys.astype(np.uint32) << np.uint32(2)) | flags.astype(np.uint32)


def extended(words: Words, places: np.ndarray, answers: list[dict], count: int) -> tuple[np.ndarray, Sent, np.ndarray]:
    """(first words, what is sent, earliest places) of the windows of 13 words around all hits."""
    starts, sent, _ = block_hashes(words, count)
    hits = np.zeros(len(words.starts) + WINDOW, np.int64)
    hits[starts] = sent.answered(answers)
    before = np.append(0, np.cumsum(hits))
    near = before[WINDOW - BLOCK + 1 :][: len(words.starts)] > before[: len(words.starts)]
    starts = np.flatnonzero(near & (words.room >= WINDOW))
    buckets = words.windows(WINDOW, _OTHER_FACTOR)[starts] % np.uint64(count)
    place = places[words.text[starts]]
    sent = Sent(words.windows(WINDOW)[starts], buckets, count, place)
    return starts, sent, place[sent.order][sent.first]


def answered(rows: DataFrame, judge: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """(chunk, answers): for each chunk and bucket, a bit for every hash sent.

    ``judge`` gets the rows (bucket, chunk, data) of one bucket and says for each hash in
    them, in order, whether its bit is set.
    """

    def run(table: pa.Table) -> pa.Table:
        bits = judge(table.column("data").to_pylist())
        edges = np.cumsum(table.column("size").to_numpy())[:-1]
        chosen = [(i, np.packbits(part).tobytes()) for i, part in enumerate(np.split(bits, edges)) if part.any()]
        own = table.select(["chunk", "bucket"]).take(pa.array([i for i, _ in chosen], pa.int64()))
        return own.append_column("bits", pa.array([part for _, part in chosen], pa.binary()))

    answers = rows.groupBy("bucket").applyInArrow(run, "chunk long, bucket int, bits binary")
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))


def indexed_blocks(parts: list[bytes]) -> np.ndarray:
    """Whether each hash is that of an indexed block and occurs elsewhere too."""
    rows = np.concatenate([np.cumsum(from_planes(part, "<u4"), dtype=np.uint32) for part in parts])
    order = np.argsort(rows)
    rows = rows[order]
    first = np.flatnonzero(np.append(True, np.diff(rows >> np.uint32(2)) != 0))
    size, flags = np.diff(np.append(first, len(rows))), np.bitwise_or.reduceat(rows, first)
    found = np.empty(len(rows), bool)
    found[order] = np.repeat((flags & 1 > 0) & ((size > 1) | (flags & 2 > 0)), size)
    return found


def earlier_windows(parts: list[bytes]) -> np.ndarray:
    """Whether an earlier document than the chunk's first with it has each window."""
    rows = np.concatenate([from_planes(part, "<i8").reshape(2, -1) for part in parts], axis=1)
    order = np.lexsort(rows[::-1])
    hashes, places = rows[:, order]
    first = np.flatnonzero(np.append(True, np.diff(hashes) != 0))
    found = np.empty(len(order), bool)
    found[order] = places > np.repeat(places[first], np.diff(np.append(first, len(order))))
    return found


def bucket_rows(sent: Sent, chunk: int, encode: Callable[[int, int], bytes]) -> Iterator[tuple[int, int, int, bytes]]:
    """(bucket, chunk, size, data) of every bucket that gets a hash."""
    for bucket in np.flatnonzero(np.diff(sent.edges)).tolist():
        first, behind = sent.edges[bucket : bucket + 2].tolist()
        yield bucket, chunk, behind - first, encode(first, behind)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row of ``docs``.

    ``text`` has the words that stay, joined by one space. NULL and empty texts
    have no words. Rows that share a doc_id are one document, so they remove
    nothing from each other. Rows without doc_id come after all others and
    remove nothing from each other either.
    """
    session_of(docs)
    chunks = write_chunks(docs)
    count = max(8, -(-(chunks.agg(F.sum("words")).first()[0] or 0) // BUCKET_HASHES))
    names = ("bucket", "chunk", "size", "data")
    schema = "bucket int, chunk long, size long, data binary"

    def columns(rows: list[tuple]) -> dict[str, list]:
        return dict(zip(names, map(list, zip(*rows)), strict=True)) if rows else {name: [] for name in names}

    def look_up():
        def run(batch):
            rows = []
            for row in batch.to_pylist():
                _, sent, hashes = block_hashes(unpacked(row["doc_ids"], row["packed"])[0], count)
                rows += bucket_rows(sent, row["chunk"], lambda a, b: planes(np.diff(hashes[a:b], prepend=np.uint32(0))))
            return columns(rows)

        return run

    def extend():
        def run(batch):
            rows = []
            for row in batch.to_pylist():
                words, places = unpacked(row["doc_ids"], row["packed"])
                _, sent, earliest = extended(words, places, row["hits"], count)
                hashes = sent.keys.view(np.int64)
                rows += bucket_rows(sent, row["chunk"], lambda a, b: planes(np.concatenate([hashes[a:b], earliest[a:b]])))
            return columns(rows)

        return run

    def remove():
        def run(batch):
            out = {"doc_id": [], "n_words": [], "n_removed": [], "text": []}
            for row in batch.to_pylist():
                words, places = unpacked(row["doc_ids"], row["packed"])
                starts, sent, earliest = extended(words, places, row["hits"], count)
                later = np.zeros(len(starts), bool)
                later[sent.order] = places[words.text[starts]][sent.order] > earliest[sent.number]
                gone = np.zeros(len(words.starts) + WINDOW, np.int64)
                repeated = starts[later | sent.answered(row["repeats"])]
                gone[repeated] += 1
                gone[repeated + WINDOW] -= 1
                keep = np.cumsum(gone[: len(words.starts)]) == 0
                out["doc_id"] += row["doc_ids"]
                out["n_words"] += words.sizes.tolist()
                out["n_removed"] += (words.sizes - np.bincount(words.text[keep], minlength=len(places))).tolist()
                out["text"] += words.kept(keep)
            return out

        return run

    hits = written(answered(map_batches(chunks, look_up, schema), indexed_blocks), "repeat-hits")
    hits = hits.withColumnRenamed("answers", "hits")
    found = chunks.join(hits, "chunk", "left")
    repeats = answered(map_batches(found, extend, schema), earlier_windows).withColumnRenamed("answers", "repeats")
    return map_batches(
        found.join(repeats, "chunk", "left"), remove, "doc_id long, n_words long, n_removed long, text string"
    )
