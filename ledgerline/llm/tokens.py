"""Token ids of texts, with the ids of frequent words remembered.

Tokenizers of the ``tokenizers`` library split a text into words before they
look up ids, and a single space between two visible characters always starts
a new word. Texts are cut at such spaces, each distinct piece is encoded once
per worker process, and the pieces' ids are joined, which gives the ids of the
whole text many times faster. A new piece that consists of words, punctuation
and line breaks is put together from these.
"""

from __future__ import annotations

import os
import re
from pathlib import Path
from unicodedata import normalize

import numpy as np
import tokenizers

#: Appended to every document.
END_ID = 1
#: A space after and before a visible character.
_CUT = re.compile(r" (?<=[!-~\w] )(?=[!-~\w])")
#: A piece that can stand between two such spaces.
_PIECE = re.compile(r"[!-~\w](?:.*[!-~\w])?", re.DOTALL)
#: Letters or digits, then punctuation. These are words of their own to a tokenizer, and so is a single line break.
_WORD_AND_MARKS = re.compile(r"(\w*?)([!-/:-@\[-`{-~]*)")
#: Remembered pieces; when there are more, all are forgotten.
KNOWN_PIECES = 2_000_000
#: New words encoded as one text.
JOINED_WORDS = 64


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The tokenizer file's text; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def encoder_of(definition: str) -> Encoder:
    """The worker process's encoder for a tokenizer file's text, with all it remembers.

    Functions of this library are sent to the workers with each task, so its
    own globals last no longer than one. The installed package does.
    """
    kept = vars(tokenizers).setdefault("kept_encoders", {})
    if definition not in kept:
        kept.clear()
        kept[definition] = Encoder(definition)
    return kept[definition]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Names of special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        #: Ids of pieces that follow a space. The keys of what doesn't follow one begin with a space, as no piece
        #: does. None marks what can't stand between two spaces.
        self.known: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text and the end id."""
        cut = [text.split(" ") for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        self._learn(set().union(*cut).difference(self.known))
        # All pieces but a text's first follow a space, which isn't kept.
        ids = [list(map(self.known.__getitem__, pieces)) for pieces in cut]
        odd = [i for i, one in enumerate(ids) if None in one]
        for i in odd:
            cut[i] = _CUT.split(texts[i])
            ids[i] = list(map(self.known.get, cut[i]))
        unknown = [(i, at) for i in odd for at in range(1, len(cut[i])) if ids[i][at] is None]
        for (i, at), found in zip(unknown, self._ids([f" {cut[i][at]}" for i, at in unknown]), strict=True):
            ids[i][at] = found
        end = np.array([END_ID], "<u4").tobytes()
        for one, first in zip(ids, self._ids([pieces[0] for pieces in cut]), strict=True):
            one[0] = first
            one.append(end)
        return list(map(b"".join, ids))

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new pieces."""
        self.known.update(dict.fromkeys(piece for piece in new if not _PIECE.fullmatch(piece)))
        composed, rest = {}, []
        for piece in new.difference(self.known):
            if not piece.isalpha():
                parts = self._parts(piece)
                if parts:
                    composed[piece] = parts
                else:
                    rest.append(piece)
        words = {piece for piece in new if piece.isalpha()}.union(*composed.values()).difference(self.known)
        rest += self._learn_words([word for word in words if word[0] != " "], " ")
        self._learn_words([word[1:] for word in words if word[0] == " " and word[1:].isalpha()], "\n")
        alone = [word for word in words if word[0] == " " and word not in self.known]
        self.known.update(zip(alone, self._ids([word[1:] for word in alone]), strict=True))
        self.known.update(zip(rest, self._ids([f" {piece}" for piece in rest]), strict=True))
        for piece, parts in composed.items():
            self.known[piece] = b"".join(map(self.known.__getitem__, parts))

    def _parts(self, piece: str) -> list[str]:
        """Keys of the words and marks that make up the piece; none if it has others."""
        parts: list[str] = []
        for line in piece.split("\n"):
            word, marks = (match := _WORD_AND_MARKS.fullmatch(line)) and match.groups() or ("", "")
            # Some letters become a letter and an accent, which would join the marks.
            if not word.isalpha() or not normalize("NFC", word).lower().isalpha():
                return []
            parts += [f" {word}" if parts else word, *([f" {marks}"] if marks else []), " \n"]
        return parts[:-1]

    def _learn_words(self, words: list[str], before: str) -> list[str]:
        """Remember the ids of words that follow ``before``; return those that the tokenizer splits."""
        left, key = [], "" if before == " " else " "
        groups = [words[at : at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
        texts = [before + before.join(group) for group in groups]
        for group, one in zip(groups, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            edges = 4 * np.append(0, np.cumsum(np.bincount(np.array(one.word_ids, np.int64))))
            # Line breaks may be words too.
            step = 2 if before == "\n" and len(edges) == 2 * len(group) + 1 else 1
            if len(edges) == step * len(group) + 1:
                ids = np.array(one.ids, "<u4").tobytes()
                spans = map(slice, edges[step - 1 : -1 : step], edges[step::step])
                self.known.update(zip([key + word for word in group], map(ids.__getitem__, spans)))
            else:
                left += group
        return left

    def _ids(self, pieces: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in encoded]
