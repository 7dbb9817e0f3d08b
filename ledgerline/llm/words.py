"""Words of many texts as arrays, found and hashed without a Python step per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; a NULL text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def mixed(hashes: np.ndarray, factor: int = _ODD) -> np.ndarray:
    """Spread the information of each hash over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(29))


@dataclass
class Words:
    """The words of several texts in a row; a word is a run of anything but ASCII white space."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        data = np.frombuffer(b"\n".join([*texts, bytes(8)]), np.uint8)
        visible = (data != 32) & ((data < 9) | (data > 13))
        visible[-8:] = False
        edges = np.flatnonzero(np.diff(visible.view(np.int8), prepend=0))
        starts, ends = edges[::2], edges[1::2]
        last = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, last), prepend=0))

    @cached_property
    def text(self) -> np.ndarray:
        """For each word, which text it is in."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from eight of its bytes at a time."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        at, left = self.starts.copy(), self.ends - self.starts
        hashes = mixed(left.astype(np.uint64))
        unread = np.arange(len(at))
        while len(unread):
            unused = np.uint64(8) * np.maximum(0, 8 - left).astype(np.uint64)
            hashes[unread] = mixed(hashes[unread] ^ (eight[at] << unused))
            longer = left > 8
            unread, at, left = unread[longer], at[longer] + 8, left[longer] - 8
        return hashes

    def windows(self, width: int, factor: int = _ODD) -> np.ndarray:
        """A hash of the ``width`` words from each word on, also where a text ends within them."""
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        total = np.zeros(len(self.hashes), np.uint64)
        for step in range(width):
            total = total * np.uint64(factor) + padded[step : step + len(total)]
        return mixed(total)

    def kept(self, keep: np.ndarray) -> list[str]:
        """For each text, its words that are kept, joined by one space."""
        chosen = np.flatnonzero(keep)
        lengths = self.ends[chosen] - self.starts[chosen] + 1
        stops = np.cumsum(lengths)
        # Each word with the white-space character behind it, which becomes a space.
        joined = self.data[np.repeat(self.ends[chosen] + 1 - stops, lengths) + np.arange(lengths.sum())]
        joined[stops - 1] = 32
        edges = np.append(0, stops)[np.searchsorted(chosen, np.append(0, np.cumsum(self.sizes)))].tolist()
        whole = joined.tobytes()
        return [whole[a : max(a, b - 1)].decode(errors="replace") for a, b in zip(edges, edges[1:])]
