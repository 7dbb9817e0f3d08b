"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, eight bytes at fixed positions. Two fingerprints
that differ in at most three bits agree in at least five bytes. An inverted
index over positional bytes finds such pairs: fingerprints meet in a posting
list, where short lists compare every pair bit by bit and long ones look up the
values within three bits. Shared bytes need no count beforehand: a pair within
three bits always has five.

A list for a single byte would hold 1/256 of the corpus, so a list's key is
four bytes at once. The fourteen sets of four positions used as keys are those
whose position numbers XOR to zero: for any three positions there is one set
that avoids them, so no pair is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_batches, texts_of, written
from ledgerline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Bytes that two fingerprints within ``MAX_BITS`` share at least.
LEAST_SHARED = 8 - MAX_BITS
KEY_POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
#: Lists up to this long compare all their pairs, longer ones look up neighbours.
PAIRWISE = 2048


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; no words: zero.

    A-Z count as lower case. Fewer words than a shingle has form one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + last] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, last)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, last, 1 << 14):
        part = hashes[first : first + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, bits) of every text: a hash that tells texts apart, and the fingerprint as a signed long."""

    def start():
        return lambda batch: {
            "doc_id": batch.column("doc_id"),
            "text_key": batch.column("text_key"),
            "bits": np.array(
                [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()], np.uint64
            ).view(np.int64),
        }

    texts = texts_of(docs, "doc_id").withColumn("text_key", text_key())
    return map_batches(texts, start, "doc_id long, text_key long, bits long")


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Names a document even if its doc_id is NULL or another text has it too; the least has the smallest doc_id."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of each a and b in ``root``, where every entry points at its tree's smallest."""
    while True:
        of_a, of_b = root[a], root[b]
        apart = of_a != of_b
        if not apart.any():
            return
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(root, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (root[root] != root).any():
            root[:] = root[root]


def link_pairs(bits: np.ndarray, root: np.ndarray, members: np.ndarray) -> None:
    """Link every pair among ``members`` within ``MAX_BITS``."""
    own = bits[members]
    for first in range(0, len(own), 256):
        differing = own[first : first + 256, None] ^ own[None, first:]
        near = np.bitwise_count(differing) <= MAX_BITS
        a, b = np.nonzero(near)
        shared = (differing[a, b].view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        a, b = a[shared >= LEAST_SHARED], b[shared >= LEAST_SHARED]
        unite(root, members[first + a], members[first + b])


def link_neighbours(bits: np.ndarray, root: np.ndarray, members: np.ndarray, free: list[int]) -> None:
    """Link ``members`` that differ in the ``free`` bytes only, by looking up every value near each.

    Takes time in proportion to the members, of which three free bytes allow
    at most 2^24.
    """
    members = members[np.argsort(bits[members])]
    own = bits[members]
    places = [8 * byte + bit for byte in free for bit in range(8)]
    for n in range(1, MAX_BITS + 1):
        for flipped in combinations(places, n):
            wanted = own ^ np.uint64(sum(1 << place for place in flipped))
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            found = np.flatnonzero(own[at] == wanted)
            unite(root, members[found], members[at[found]])


def link_list(bits: np.ndarray, key: tuple[int, ...]) -> np.ndarray:
    """For each fingerprint of one posting list, the position of its group's first.

    In a long list, pairs that share a fifth byte are found by that byte, one
    position after the other.
    """
    root = np.arange(len(bits))
    if len(bits) <= PAIRWISE:
        link_pairs(bits, root, root.copy())
        return root
    free = [p for p in range(8) if p not in key]
    for position in free:
        byte = (bits >> np.uint64(8 * position)).astype(np.uint8)
        order = np.argsort(byte, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(byte[order])) + 1):
            if len(members) <= PAIRWISE:
                link_pairs(bits, root, members)
            else:
                link_neighbours(bits, root, members, [p for p in free if p != position])
    return root


def links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``MAX_BITS`` of each other.

    ``distinct`` has every fingerprint once, in column ``bits``. A posting
    list gives as many links as it needs to connect its groups, not one for
    every pair.
    """
    keys = []
    for number, positions in enumerate(KEY_POSITIONS):
        mask = int.from_bytes(bytes(255 if p in positions else 0 for p in range(8)), "little", signed=True)
        keys.append(F.struct(F.lit(number).alias("positions"), F.col("bits").bitwiseAND(F.lit(mask)).alias("bytes")))
    lists = (
        distinct.select("bits", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
        .select(F.col("key.positions").alias("positions"), "members")
    )

    def start():
        def run(batch):
            a, b = [], []
            for number, members in zip(batch.column("positions").to_pylist(), batch.column("members")):
                signed = np.sort(members.values.to_numpy())
                root = link_list(signed.view(np.uint64), KEY_POSITIONS[number])
                tied = np.flatnonzero(root != np.arange(len(root)))
                a.append(signed[root[tied]])
                b.append(signed[tied])
            return {"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []}

        return run

    return map_batches(lists, start, "a long, b long")


def grouped(marked: DataFrame) -> DataFrame:
    """(bits, component, first) of every distinct fingerprint: its group, and the key of its first document."""
    firsts = written(marked.groupBy("bits").agg(F.min(document_key()).alias("first")), "distinct-fingerprints")
    tied = connected_components(links(firsts))
    return firsts.join(tied, F.col("bits") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "bits").alias("component"), "first"
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits, component_id) of every row of ``docs``.

    Texts whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to. NULL and empty
    texts have fingerprint 0 and are linked like any other; a group without
    any doc_id has the component NULL. Repeated rows stay repeated.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = grouped(marked).select("bits", "component", F.col("first.doc_id").alias("first"))
    named = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    members = written(groups.join(named, "component").select("bits", "component_id"), "near-duplicates")
    return marked.join(members, "bits").select("doc_id", "bits", "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of its smallest doc_id.

    A row without doc_id stays only if its whole group has none. Where texts
    share a doc_id, each still stands for its own group.
    """
    groups = grouped(written(fingerprints(docs), "fingerprints"))
    kept = written(groups.groupBy("component").agg(F.min("first").alias("key")).select("key"), "kept-documents")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))
    # Structs are equal if the same fields are NULL. Grouped by the kept key, rows stay where the join has put them.
    same = rows.select(document_key().alias("own_key"), "row").join(kept, F.col("own_key") == F.col("key"))
    return same.groupBy("key").agg(F.min("row").alias("row")).select("row.*")
