"""Document fingerprints from improbable features.

Every window of 64 bytes has an entropy. Most windows of a text have a middling
one, so windows far from it are rare and mark a text well. Within each run of
64 neighbouring windows the rarest gets a vote, and windows with enough votes
are the text's features. So are some short pieces, spread over every text in
the same way, because short and monotonous texts have few rare windows.

Hashes of the features go into a chain of Bloom filters, each with a limited
number of features. Two fingerprints are as alike as their filters' common bits
exceed what chance gives.

The scale of rarity is fixed, so fingerprints made at different times and from
different corpora can be compared, and equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_batches

WINDOW = 64
#: Votes that make a window a feature.
VOTES = 16
#: Bytes of a piece, which are read as one number, and of how many neighbouring pieces one is always a feature.
PIECE, PIECES = 8, 12
#: Entropy in bits of a common window, and below which a window says nothing.
COMMON, LEAST = 4.2, 1.5
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Share of the possible excess over chance that counts as no likeness.
NOISE = 0.3
#: Bytes handled at once, and how far a feature's votes reach.
SLICE, REACH = 1 << 20, 4 * WINDOW

_TERMS = np.arange(WINDOW + 1) * np.log2(np.maximum(1, np.arange(WINDOW + 1)))
#: Growth of the entropy's sum when a byte value occurs once more, in fixed point.
_GROWTH = np.rint(np.diff(_TERMS) * (1 << 20)).astype(np.int64)
_POWERS = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64))


def entropies(data: np.ndarray) -> np.ndarray:
    """Entropy in bits of every window, from how often each byte recurs near itself."""
    if len(data) < WINDOW:
        return np.zeros(0)
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        behind[lag:] += same
        ahead[:-lag] += same
    entered, left = np.cumsum(_GROWTH[behind]), np.cumsum(_GROWTH[ahead])
    total = entered[WINDOW - 1 :] - np.append(0, left[: len(data) - WINDOW])
    return np.log2(WINDOW) - total / (WINDOW << 20)


def feature_hashes(data: np.ndarray, bits: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the text's features in order, each once; ``bits`` are its entropies, if known.

    Short and monotonous texts have few rare windows. So in every text, one of
    any ``PIECES`` neighbouring short pieces is a feature too, the one with the
    least hash. Zeros behind a text shorter than a piece let even that have one.
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at in range(0, len(data), SLICE):
        first = max(0, at - REACH)
        part = data[first : at + SLICE + REACH]
        rare = rare_windows(entropies(part) if bits is None else bits)
        rare = rare[(rare + first >= at) & (rare + first < at + SLICE)]
        for some in range(0, len(rare), 4096):
            windows = np.lib.stride_tricks.sliding_window_view(part, WINDOW)[rare[some : some + 4096]]
            hashes.append((windows.astype(np.uint64) + 1) @ _POWERS)
        pieces, own = chosen_pieces(part)
        inside = (pieces + first >= at) & (pieces + first < at + SLICE)
        hashes.append(own[inside])
        places += [rare + first, pieces[inside] + first]
    # In the order of the text, an edit leaves the filters before it alone.
    ordered = np.concatenate(hashes)[np.argsort(np.concatenate(places), kind="stable")]
    return ordered[np.sort(np.unique(ordered, return_index=True)[1])]


def rare_windows(bits: np.ndarray) -> np.ndarray:
    """Where the windows with enough votes begin, from the entropies of all windows."""
    if not len(bits):
        return np.zeros(0, np.int64)
    dull = bits < LEAST
    common = np.where(dull, 1 << 20, (1 << 19) - np.rint(np.abs(bits - COMMON) * 1000)).astype(np.int64)
    rarest = (common << 32) + np.arange(len(common))
    for reach in (1, 2, 4, 8, 16, 32):
        if len(rarest) > reach:
            rarest = np.minimum(rarest[reach:], rarest[:-reach])
    votes = np.bincount(rarest & 0xFFFFFFFF, minlength=len(common))
    return np.flatnonzero((votes >= VOTES) & ~dull)


def chosen_pieces(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces with the least hash among their neighbours begin, and these hashes."""
    # All pieces lie within the text, unless it is shorter than one.
    padded = np.append(part, np.zeros(PIECE, np.uint8))
    hashes = np.ndarray(max(1, len(part) - PIECE + 1), "<u8", padded, strides=(1,))
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    # The lowest bits give the place, so that the leftmost of equals wins.
    least = (hashes & np.uint64(-(1 << 24) & (1 << 64) - 1)) + np.arange(len(hashes), dtype=np.uint64)
    for reach in (1, 2, 4, PIECES - 8):
        if len(least) > reach:
            least = np.minimum(least[:-reach], least[reach:])
    least &= np.uint64((1 << 24) - 1)
    chosen = least[np.append(True, least[1:] != least[:-1])].astype(np.int64)
    return chosen, hashes[chosen]


def filters_of_all(texts: list[str]) -> list[np.ndarray]:
    """:func:`filters_of` each text.

    Entropies of short texts are found over many joined texts at once, since a
    window's entropy depends on its own bytes only.
    """
    out: list[np.ndarray] = []
    joined: list[np.ndarray] = []
    size = 0

    def finish() -> None:
        bits, at = entropies(np.concatenate(joined)), 0
        for data in joined:
            out.append(filters_of_bytes(data, bits[at : at + max(0, len(data) - WINDOW + 1)]))
            at += len(data)
        joined.clear()

    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        if joined and size + len(data) > SLICE:
            finish()
            size = 0
        if len(data) > SLICE:
            out.append(filters_of_bytes(data))
        else:
            joined.append(data)
            size += len(data)
    if joined:
        finish()
    return out


def filters_of(text: str) -> np.ndarray:
    """The chain of Bloom filters, one row of bytes each; no text: no filter."""
    return filters_of_bytes(np.frombuffer(text.encode(), np.uint8))


def filters_of_bytes(data: np.ndarray, bits: np.ndarray | None = None) -> np.ndarray:
    hashes = feature_hashes(data, bits)
    bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    for number in range(HASHES):
        place = (hashes >> np.uint64(9 + 11 * number)) % np.uint64(FILTER_BITS)
        bits[np.arange(len(hashes)) // FILTER_FEATURES, place.astype(np.int64)] = True
    return np.packbits(bits, axis=1)


def encoded(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: each filter of the shorter chain against its best match in the other, by the bits it has."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(b) == 0)
    size_a, size_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for row in range(len(a)):
        common = np.bitwise_count(a[row] & b).sum(axis=1, dtype=np.int64)
        most = np.minimum(size_a[row], size_b)
        chance = size_a[row] * size_b / FILTER_BITS
        floor = chance + NOISE * (most - chance)
        best[row] = np.clip((common - floor) / np.maximum(most - floor, 1e-9), 0, 1).max()
    return float(min(1.0, (best * size_a).sum() / size_a.sum()))


def compare_texts(frame: DataFrame, others: tuple[str, ...], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprints of a text and of other texts in its row, and how alike each of these is to it.

    Returns the columns ``keep``, ``fingerprint``, and for each other column
    ``<name>_fingerprint`` and ``<name>_likeness`` (0 to 1). NULL texts are
    empty, and two empty texts are alike; repeated rows stay. A text that
    neighbouring rows have as well is read once.
    """

    def start():
        known: dict[str, np.ndarray] = {}

        def run(batch):
            nonlocal known
            columns = [[value or "" for value in batch.column(name).to_pylist()] for name in (text, *others)]
            fresh = list(dict.fromkeys(one for column in columns for one in column if one not in known))
            known |= zip(fresh, filters_of_all(fresh))
            out = {name: batch.column(name).to_pylist() for name in keep}
            out["fingerprint"] = [encoded(known[own]) for own in columns[0]]
            for name, column in zip(others, columns[1:], strict=True):
                out[f"{name}_fingerprint"] = [encoded(known[other]) for other in column]
                out[f"{name}_likeness"] = [likeness(known[own], known[other]) for own, other in zip(columns[0], column)]
            known = {column[-1]: known[column[-1]] for column in columns if column}
            return out

        return run

    added = {"fingerprint": "string"}
    for name in others:
        added |= {f"{name}_fingerprint": "string", f"{name}_likeness": "double"}
    types = {name: frame.schema[name].dataType.simpleString() for name in keep} | added
    schema = ", ".join(f"`{name}` {kind}" for name, kind in types.items())
    return map_batches(frame.select(*keep, text, *others), start, schema)
