"""Periodic runs of words: stretches in which the same words come round again and again.

A run is a stretch of consecutive words whose smallest period is q, at least
``REPEATS`` periods and ``SHORTEST`` words long, that can't be extended.

Every run of period q covers neighbouring points of a grid whose spacing
depends on q alone. So for each q the words at the grid's points are compared
with those q further on. Where neighbouring points agree, the stretch is
measured in both directions by the longest common extension (LCE) of two
places. The spacings grow with q, so all grids together have about n log n
points.

LCE values come from a difference cover: a set of residues such that any two
places reach sampled ones after the same few words. Only suffixes at sampled
places are sorted. Two places are compared word by word until both are
sampled; from there the smallest common prefix between their ranks answers.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_batches
from ledgerline.llm.words import Words, mixed, utf8

SHORTEST, REPEATS = 24, 3
#: Every difference modulo ``CYCLE`` is one of two members of ``COVER``.
CYCLE, COVER = 13, (0, 1, 3, 9)
#: Pairs of places measured at once.
PAIRS = 1 << 18


class Extensions:
    """Longest common extensions within an array of words.

    The array's last words must differ from all others, or extensions would
    run into its end.
    """

    def __init__(self, words: np.ndarray):
        size = -(-len(words) // CYCLE) * CYCLE + CYCLE
        # What is behind the end agrees with nothing.
        behind = mixed(np.arange(size + 2 * CYCLE - len(words), dtype=np.uint64) + np.uint64(1 << 40))
        self.words = np.concatenate([words, behind])
        sampled = np.zeros(CYCLE, bool)
        sampled[list(COVER)] = True
        places = np.flatnonzero(np.tile(sampled, size // CYCLE))
        self.steps = np.array(
            [[next(d for d in range(CYCLE) if sampled[(a + d) % CYCLE] and sampled[(b + d) % CYCLE]) for b in range(CYCLE)] for a in range(CYCLE)]
        )
        block = np.zeros(len(places), np.uint64)
        for step in range(CYCLE):
            block = block * np.uint64(0x9E3779B97F4A7C15) + self.words[places + step]
        self._sort(np.unique(block, return_inverse=True)[1])
        self.sample = np.full(size, -1)
        self.sample[places] = np.arange(len(places))

    def _sort(self, rank: np.ndarray) -> None:
        """Order sampled suffixes block by block, doubling the blocks compared."""
        count, reach, levels = len(rank), len(COVER), [rank]
        while rank.max() + 1 < count:
            ahead = np.append(rank[reach:] + 1, np.zeros(min(reach, count), rank.dtype))
            rank = np.unique(rank * (count + 1) + ahead, return_inverse=True)[1]
            levels.append(rank)
            reach *= 2
        self.rank = rank
        order = np.empty(count, np.int64)
        order[rank] = np.arange(count)
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(count - 1, np.int32)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero((left < count) & (right < count))
            same = inside[levels[level][left[inside]] == levels[level][right[inside]]]
            common[same] += 1 << level
            left[same] += len(COVER) << level
            right[same] += len(COVER) << level
        self.least = [common]
        while 2 << len(self.least) - 1 < count:
            half, below = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(below[:-half], below[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree from the places on, ``most`` at most."""
        length, open_pairs = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(CYCLE):
            open_pairs = open_pairs[most[open_pairs] > step]
            open_pairs = open_pairs[self.words[a[open_pairs] + step] == self.words[b[open_pairs] + step]]
            if not len(open_pairs):
                break
            length[open_pairs] += 1
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from each place in ``a`` and the different place in ``b`` on."""
        steps = self.steps[a % CYCLE, b % CYCLE]
        length = self._compare(a, b, steps)
        met = np.flatnonzero(length == steps)
        a, b = a[met] + steps[met], b[met] + steps[met]
        ranks = self.rank[self.sample[np.array([a, b])]]
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        level = np.log2(high - low).astype(np.int64)
        blocks = np.zeros(len(met), np.int64)
        for one in np.unique(level).tolist():
            own = np.flatnonzero(level == one)
            blocks[own] = np.minimum(self.least[one][low[own]], self.least[one][high[own] - (1 << one)])
        blocks *= CYCLE
        length[met] += blocks + self._compare(a + blocks, b + blocks, np.full(len(met), CYCLE))
        return length


def suspects(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which grid points agree.

    ``ends`` are the texts' ends; texts must come longest first.
    """
    sizes = np.diff(ends, prepend=0)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, int(sizes.max(initial=0)) // REPEATS + 1):
        # So many words in a row agree with those a period further on.
        agree = max(SHORTEST, REPEATS * period) - period
        long_enough = np.searchsorted(-sizes, -(agree + period), side="right")
        if not long_enough:
            break
        gap, part = agree // 2, words[: ends[long_enough - 1]]
        same = part[: len(part) - period : gap] == part[period::gap]
        at = np.flatnonzero(same[:-1] & same[1:]) * gap
        for between in (1, gap // 2, gap - 1):
            at = at[part[at + between] == part[at + between + period]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words' hashes, all runs as (start, length, period) in order."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = [i for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])) if len(texts[i]) >= SHORTEST]
    if not order:
        return runs
    # A mark behind each text that no other place has, so no stretch goes beyond.
    marks = mixed(np.arange(len(order), dtype=np.uint64) + np.uint64(1 << 41))
    words = np.concatenate([part for i, mark in zip(order, marks) for part in (texts[i], np.array([mark]))])
    ends = np.cumsum([len(texts[i]) + 1 for i in order])
    places, periods = suspects(words, ends)
    if not len(places):
        return runs
    # Only texts with a suspected place are indexed.
    text = np.searchsorted(ends, places, side="right")
    chosen = np.unique(text)
    starts = np.append(0, ends[:-1])
    part = np.concatenate([words[starts[t] : ends[t]] for t in chosen])
    first = np.cumsum(ends[chosen] - starts[chosen]) - (ends[chosen] - starts[chosen])
    places += (first - starts[chosen])[np.searchsorted(chosen, text)]
    ahead, back = Extensions(part), Extensions(np.append(part[::-1], marks[:1] ^ np.uint64(1)))
    found = []
    for at in range(0, len(places), PAIRS):
        place, period = places[at : at + PAIRS], periods[at : at + PAIRS]
        behind = back(len(part) - place, len(part) - place - period)
        length = behind + ahead(place, place + period) + period
        own = length >= np.maximum(SHORTEST, REPEATS * period)
        found.append(np.unique(np.column_stack([place - behind, length, period])[own], axis=0))
    # Stretches also have the multiples of their smallest period.
    table = np.unique(np.concatenate(found), axis=0)
    table = table[np.append(True, (np.diff(table[:, :2], axis=0) != 0).any(axis=1))[: len(table)]]
    owner = np.searchsorted(first, table[:, 0], side="right") - 1
    table[:, 0] -= first[owner]
    for number, run in zip(owner.tolist(), table.tolist()):
        runs[order[chosen[number]]].append(tuple(run))
    return [sorted(one, key=lambda run: (run[0], run[2])) for one in runs]


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most periods; of equals the first, then the one with the smaller period."""
    return max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, strongest, text) of every row of ``docs``.

    ``runs`` lists all runs as (start, length, period) in words. ``text`` has
    the words joined by one space, of every run only the first period. NULL
    and empty texts have no run and an empty text. Repeated rows and rows
    without doc_id are treated like any other.
    """

    def start():
        def run(batch):
            words = Words.of(utf8(batch.column("text")))
            runs = find_runs(np.split(words.hashes, np.cumsum(words.sizes)[:-1]))
            gone = np.zeros(len(words.starts) + 1, np.int64)
            for first, own in zip((np.cumsum(words.sizes) - words.sizes).tolist(), runs, strict=True):
                for at, length, period in own:
                    gone[first + at + period] += 1
                    gone[first + at + length] -= 1
            return {
                "doc_id": batch.column("doc_id"),
                "runs": [[dict(zip(("start", "length", "period"), one)) for one in own] for own in runs],
                "strongest": [dict(zip(("start", "length", "period"), strongest(own))) if own else None for own in runs],
                "text": words.kept(np.cumsum(gone[:-1]) == 0),
            }

        return run

    one = "struct<start: long, length: long, period: long>"
    return map_batches(
        docs.select("doc_id", "text"), start, f"doc_id long, runs array<{one}>, strongest {one}, text string"
    )
