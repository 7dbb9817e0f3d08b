"""Token ids on disk as compressed byte planes.

Documents are stored in ascending doc_id order. Their ids are cut into blocks
of fixed size; a block is transposed so that the lowest bytes of all its ids
come first, then the second bytes, and so on, and each of these planes is
compressed with zstandard. The upper planes are nearly constant, so they
almost vanish.

A store is a folder with two Parquet datasets. ``chunks`` has one row for a
run of whole documents: their doc_ids, their numbers of ids, and the blocks.
``index`` has, for each part of the order, how many ids come before it.
Spark's writers commit both, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_batches, session_of, texts_of
from ledgerline.llm.tokens import encoder_of

BLOCK_IDS = 1 << 16


def pack_block(ids: np.ndarray) -> bytes:
    """Number of ids, sizes of the four compressed planes, planes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return struct.pack("<5I", len(ids), *map(len, planes)) + b"".join(planes)


def unpack_block(block: bytes) -> np.ndarray:
    count, *sizes = struct.unpack_from("<5I", block)
    out, at = np.empty((count, 4), np.uint8), 20
    for plane, size in enumerate(sizes):
        out[:, plane] = np.frombuffer(zstandard.ZstdDecompressor().decompress(block[at : at + size]), np.uint8)
        at += size
    return out.reshape(-1).view("<u4")


def write_store(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every text and write the store to the new folder ``path``.

    ``tokenizer`` is the text of a tokenizer file. NULL texts are empty and
    have the end id only; rows without doc_id come first; rows that share one
    are ordered by a hash of their text.
    """
    session_of(docs)
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts_of(docs, "doc_id").repartitionByRange(*order).sortWithinPartitions(*order)

    def start():
        encoder, part, before = encoder_of(tokenizer), TaskContext.get().partitionId(), 0

        def run(batch):
            nonlocal before
            encoded = encoder.encode(batch.column("text").to_pylist())
            ids = np.frombuffer(b"".join(encoded), "<u4")
            blocks = [pack_block(ids[at : at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
            row = {
                "part": [part],
                "start": [before],
                "doc_ids": [batch.column("doc_id").to_pylist()],
                "lengths": [[len(one) // 4 for one in encoded]],
                "blocks": [blocks],
            }
            before += len(ids)
            return row

        return run

    schema = "part int, start long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
    map_batches(ordered, start, schema).write.option("compression", "none").parquet(f"{path}/chunks")
    spark = docs.sparkSession
    parts = (
        spark.read.parquet(f"{path}/chunks")
        .groupBy("part")
        .agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("ids"))
    )
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    parts.select("part", before.alias("before")).write.parquet(f"{path}/index")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, from its decoded ids."""
    chunks = spark.read.parquet(f"{path}/chunks").join(spark.read.parquet(f"{path}/index"), "part")

    def start():
        def run(batch):
            out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
            for row in batch.to_pylist():
                ids = np.concatenate([unpack_block(block) for block in row["blocks"]])
                at = 0
                for doc_id, length in zip(row["doc_ids"], row["lengths"], strict=True):
                    out["doc_id"].append(doc_id)
                    out["start"].append(row["before"] + row["start"] + at)
                    out["n_tokens"].append(length)
                    out["ids_crc32"].append(zlib.crc32(ids[at : at + length].tobytes()))
                    at += length
            return out

        return run

    digests = map_batches(chunks, start, "doc_id long, start long, n_tokens long, ids_crc32 long")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "64")
    return digests
