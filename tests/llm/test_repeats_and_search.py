"""Runs of words, repeated passages of words and lexical search against plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import block_repeats, lexical_search, word_runs
from ledgerline.llm.words import Words

SCHEMA = "doc_id long, text string, chunk string, item string, score string, words int"


def plain_runs(words):
    best = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                best.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((*span, period) for span, period in best.items()), key=lambda run: (run[0], run[2]))


def made_up_texts(rng):
    """Random words with periodic stretches in them."""
    for _ in range(rng.randint(0, 8)):
        words = rng.choices("abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])], k=rng.randint(0, 90))
        if rng.random() < 0.6:
            words += rng.choices(["x", "yy", "é", "a-very-long-word", "z"], k=rng.randint(1, 40)) * rng.randint(2, 12)
            words += rng.choices("abc", k=rng.randint(0, 30))
        yield rng.choice([" ", "\t\n"]).join(words).encode()


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(150):
        texts = list(made_up_texts(rng))
        words = Words.of(texts)
        found = word_runs.find_runs(np.split(words.hashes, np.cumsum(words.sizes)[:-1]) if texts else [])
        assert found == [plain_runs(text.split()) for text in texts]


def test_strongest_run_is_exact():
    # 3 + 1/3 and 10/3 are equal, 3.3333333 is less.
    assert word_runs.strongest([(9, 10_000_000, 3_000_000), (5, 100, 30), (5, 10, 3), (0, 33_333_333, 10_000_000)]) == (5, 10, 3)
    assert word_runs.strongest([]) is None


def test_collapsing_odd_rows(spark):
    line = "one two three"
    rows = [(1, " \n".join([line] * 9) + " end"), (1, line), (None, None), (4, ""), (5, " \n"), (6, "w " * 24)]
    docs = spark.createDataFrame([(*row, "c", "i", "s", 1) for row in rows], SCHEMA)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.text) for r in word_runs.collapse_runs(docs).collect()]
    nothing = ([], None, "")
    assert got == [
        (1, [(0, 27, 3)], (0, 27, 3), f"{line} end"), (1, [], None, line),
        (None, *nothing), (4, *nothing), (5, *nothing), (6, [(0, 24, 1)], (0, 24, 1), "w"),
    ]
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_removal(rows):
    docs = [(math.inf if doc_id is None else doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for place, words in docs:
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            first[window] = min(place, first.get(window, place))
    for (doc_id, _), (place, words) in zip(rows, docs):
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < place:
                gone.update(range(at, at + 13))
        yield doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


@pytest.mark.parametrize("chunk_bytes", [1500, 4 << 20])
def test_repeats_equal_a_plain_search(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(block_repeats, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(chunk_bytes)
    shared = [rng.choices(["alpha", "b", "çé", "d" * 30, "of"], k=rng.randint(5, 40)) for _ in range(6)]
    rows = [(None, None), (None, " ".join(shared[0])), (None, " ".join(shared[0])), (90, ""), (91, "\n"), (-5, " ".join(shared[1]))]
    for doc_id in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared) if rng.random() < 0.6 else [f"w{rng.randrange(400)}" for _ in range(rng.randint(1, 50))]
        rows.append((doc_id % 50, " ".join(words)))
    docs = spark.createDataFrame([(*row, "c", "i", "s", 1) for row in rows], SCHEMA).repartition(3)

    def key(row):
        return repr(row)

    got = [tuple(row) for row in block_repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=key) == sorted(plain_removal(rows), key=key)
    assert sum(row[2] for row in got) > 500
    assert block_repeats.remove_repeats(docs.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs, items, top=10):
    docs = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    n_docs, total = sum(bool(terms) for _, terms in docs), sum(terms.total() for _, terms in docs)
    having = Counter(term for _, terms in docs for term in terms)
    for item_id, text in items:
        found = []
        for doc_id, terms in docs:
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if tf := terms[term]:
                    length = 100 - 75 + 75 * terms.total() * n_docs // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 8 * length))
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, nameless, doc_id) in enumerate(sorted(found)[:top], 1):
            yield item_id, rank, None if nameless else doc_id, -score


def test_search_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["The", "the", "river", "x1", "été", "É", "a_b", "Stone", "light"] + [f"t{i}" for i in range(40)]

    def text(longest):
        return rng.choice([" ", "-", "\x7f"]).join(rng.choices(vocabulary, k=rng.randint(0, longest)))

    docs = [(i, text(60)) for i in range(300)] + [(None, "river river"), (900, "river river"), (7, "river river"), (8, None), (9, "!?")]
    docs += [(1000 + i, "stone light x1") for i in range(40)]
    items = [(i, text(12)) for i in range(30)] + [(None, "river"), (3, None), (4, "stone light x1"), (4, "stone light x1")]
    frame = spark.createDataFrame([(*row, "c", "i", "s", 1) for row in docs], SCHEMA).repartition(4)
    asked = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, item int")
    want = sorted(plain_search(docs, items), key=repr)
    assert sorted(map(tuple, lexical_search.best_documents(frame, asked).collect()), key=repr) == want
    # Many small tiles and blocks give the same.
    monkeypatch.setattr(lexical_search, "EXACT", 10**11)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 8)
    assert sorted(map(tuple, lexical_search.best_documents(frame, asked).collect()), key=repr) == want
    assert lexical_search.best_documents(frame.limit(0), asked).count() == 0
    assert lexical_search.best_documents(frame, asked.limit(0)).count() == 0
