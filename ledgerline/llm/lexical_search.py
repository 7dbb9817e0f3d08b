"""Ranked lexical search: the documents that share most, and rarest, terms with each item.

Scores are whole numbers, so ranks don't depend on the order of additions:

* a term that df of N documents have weighs ``1000 ln((2N + 2) / (2df + 1))``;
* a document with tf of them counts ``10^9 tf / (1000 tf + 8m)``, where m
  grows from 25 with the document's length against the mean;
* an item's score is the sum of weight times count over its terms.

Two scans do the work. The first counts N, the terms of all documents and, for
the items' terms only, df. In the second, each batch of documents becomes a
dense tile of counts over the item terms it has. It is multiplied with the
matching rows of the items' weights by BLAS. Weights are cut into tiles whose
sums stay below 2^53, where floating-point numbers hold every integer. Each
task keeps its best documents for each item, so few rows are shuffled.

Items come to every task, in blocks of bounded size: more items mean more
scans, not larger tasks.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import session_of
from ledgerline.llm.words import utf8

#: Items and bytes of item texts in one block.
BLOCK_ITEMS, BLOCK_BYTES = 256, 500_000
#: Largest value of a document's count for a term.
IMPACT = 10**6
EXACT = 1 << 53
#: Letters and digits stay, the former in lower case; other ASCII characters part terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def tally(texts: list[bytes], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms of each text, text, term number, occurrences) for the numbered terms the texts have."""
    sizes, keys = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
    for i, text in enumerate(texts):
        terms = terms_of(text)
        sizes[i] = len(terms)
        found = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
        keys.append(found[found >= 0] + i * len(numbers))
    key, times = np.unique(np.concatenate(keys), return_counts=True)
    text, term = np.divmod(key, max(1, len(numbers)))
    return sizes, text, term, times


def exact_tiles(weights: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(first row, row behind the last, weights): tiles that add up to ``weights`` and whose products stay exact."""
    tiles, most = [], (EXACT - 1) // IMPACT
    while weights.any():
        part = np.minimum(weights, most)
        weights = weights - part
        first, total = 0, 0
        for row, size in enumerate(part.max(axis=1).tolist()):
            if total + size > most:
                tiles.append((first, row, part[first:row].astype(np.float64)))
                first, total = row, 0
            total += size
        tiles.append((first, len(part), part[first:].astype(np.float64)))
    return tiles


class Best:
    """The ``top`` documents of each item so far; of equal scores the smaller ids."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.rows = np.zeros((0, 3), np.int64)
        self.least = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores, one row a document."""
        # A document that equals the last of the best may still have a smaller id.
        document, item = np.nonzero(scores >= self.least)
        new = np.column_stack([item, scores[document, item], ids[document]])
        rows = np.concatenate([self.rows, new])
        rows = rows[np.lexsort([rows[:, 2], -rows[:, 1], rows[:, 0]])]
        first = np.searchsorted(rows[:, 0], np.arange(len(self.least)))
        place = np.arange(len(rows)) - first[rows[:, 0]]
        self.rows = rows[place < self.top]
        full = rows[place == self.top - 1]
        self.least[full[:, 0]] = full[:, 1]


def _search(docs: DataFrame, items: list[bytes], top: int) -> DataFrame:
    """(item, doc_id, score): at least the best ``top`` documents of each numbered item."""
    counts = [Counter(terms_of(text)) for text in items]
    numbers = {term: number for number, term in enumerate(dict.fromkeys(term for count in counts for term in count))}

    def count(batches):
        total, having = np.zeros(2, np.int64), np.zeros(len(numbers), np.int64)
        for batch in batches:
            sizes, _, term, _ = tally(utf8(batch.column("text")), numbers)
            total += np.count_nonzero(sizes), sizes.sum()
            having += np.bincount(term, minlength=len(numbers))
        rows = [np.arange(-2, len(numbers)), np.append(total, having)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, rows)), names=["term", "n"])

    # One row for each term of this block of items.
    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect())
    documents, all_terms = sums.get(-2, 0), sums.get(-1, 0)
    having = np.array([sums.get(number, 0) for number in range(len(numbers))], np.int64)

    def rank(batches):
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * having + 1))).astype(np.int64)
        weights = np.zeros((len(numbers), len(items)), np.int64)
        for item, own in enumerate(counts):
            for term, times in own.items():
                weights[numbers[term], item] = weight[numbers[term]] * times
        tiles, best = exact_tiles(weights), Best(len(items), top)
        for batch in batches:
            sizes, text, term, times = tally(utf8(batch.column("text")), numbers)
            if not len(text):
                continue
            length = 25 + 75 * sizes * documents // all_terms
            impact = 10**9 * times // (1000 * times + 8 * length[text])
            present, column = np.unique(term, return_inverse=True)
            dense = np.zeros((len(sizes), len(present)))
            dense[text, column] = impact
            scores = np.zeros((len(sizes), len(items)), np.int64)
            for first, behind, tile in tiles:
                a, b = np.searchsorted(present, [first, behind])
                scores += (dense[:, a:b] @ tile[present[a:b] - first]).astype(np.int64)
            best.add(scores, batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy())
        columns = list(map(pa.array, best.rows.T.copy()))
        yield pa.RecordBatch.from_arrays(columns, names=["item", "score", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(rank, "item long, score long, doc_id long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents with a score above 0 for each row of ``items``.

    ``items`` has (item_id, text). Equal scores rank by ascending doc_id;
    documents without one come last among their equals and have NULL. NULL
    texts have no terms: such items find nothing, such documents aren't found.
    Repeated rows on either side count separately.
    """
    spark = session_of(docs)
    size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-size[0] // BLOCK_ITEMS), -(-size[1] // BLOCK_BYTES))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(own)], "item long, item_id long")
        rows = _search(docs, [(row.text or "").encode() for row in own], top)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        ranked = rows.withColumn("rank", place).where(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(names), "item"))
    named = F.when(F.col("doc_id") < np.iinfo(np.int64).max, F.col("doc_id")).alias("doc_id")
    return reduce(DataFrame.union, found).select("item_id", "rank", named, "score")
