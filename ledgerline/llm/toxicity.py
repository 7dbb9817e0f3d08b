"""Toxicity scores from subword-bag embeddings.

A word's vector is the mean of the vectors of its character n-grams, a
passage's vector is the mean of its words' vectors, and a linear softmax over
that vector separates toxic from other passages. Embeddings and softmax are
trained jointly. Because words share n-gram vectors, unseen inflections and
misspellings score like the words they resemble.

A few insults in a long text vanish in its mean, so a text scores as its most
toxic passage does. A passage starts at every word, so none of them splits what
stands together. Training knows labels of whole texts only: each step corrects
the highest-scoring passages of each text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_batches, texts_of

#: A power of two.
PASSAGE_WORDS = 16
DIMENSIONS = 6
#: Shortest and longest n-gram; a word's ends count as characters.
SHORTEST, LONGEST = 3, 6
#: N-grams share vectors by hash; this many keep collisions rare.
BUCKETS = 1 << 20
#: N-grams in fewer training texts than this have no vector.
LEAST_TEXTS = 5
#: Log odds of a passage word at the start per unit of lean, and the length of
#: a training step for the embeddings.
START, RATE = 40.0, 100.0
#: Words handled at once, to bound memory for very long texts.
SLICE = 100_000
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    """Lower-case words; a text shorter than a passage is filled up with empty ones."""
    words = _WORD.findall(text.lower())
    return words + [""] * (PASSAGE_WORDS - len(words))


def ngrams_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all words' n-grams, and the position of the word of each."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    gap = codes == 32
    word = np.cumsum(gap) - 1
    key, inside = codes.copy(), np.ones(len(codes), dtype=bool)
    buckets, owners = [], []
    for n in range(2, LONGEST + 1):
        size = max(0, len(codes) - n + 1)
        key = key[:size] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n > 2:
            inside = inside[:size] & ~gap[n - 2 : n - 2 + size]
        if n >= SHORTEST:
            at = np.flatnonzero(inside[:size])
            mixed = (key[at] ^ (key[at] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            buckets.append((mixed >> np.uint64(44)).astype(np.int64))
            owners.append(word[at])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """The trained layers folded together.

    Both means are linear, so each n-gram needs only its vector's product
    with the softmax weights: its share in the log odds of the toxic class.
    """

    odds: np.ndarray
    bias: float

    def word_odds(self, words: list[str]) -> np.ndarray:
        parts = []
        for first in range(0, len(words), SLICE):
            part = words[first : first + SLICE]
            gram, owner = ngrams_of(part)
            total = np.bincount(owner, self.odds[gram], len(part))
            parts.append(total / np.maximum(1, np.bincount(owner, minlength=len(part))))
        return np.concatenate(parts)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic class for the worst passage of each text."""
        if not texts:
            return np.zeros(0)
        docs = [words_of(text) for text in texts]
        odds = self.word_odds([word for doc in docs for word in doc])
        starts, first = passages_of([len(doc) for doc in docs])
        worst = np.maximum.reduceat(passage_sums(odds)[starts] / PASSAGE_WORDS, first)
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50)))


def passages_of(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start in the texts' joined words, and each text's first passage."""
    offsets = np.cumsum([0, *lengths])
    starts = [np.arange(at, at + n - PASSAGE_WORDS + 1) for at, n in zip(offsets, lengths)]
    return np.concatenate(starts), np.cumsum([0, *map(len, starts)])[:-1]


def passage_sums(values: np.ndarray) -> np.ndarray:
    """The sum of a passage's values from each position on.

    Sums double in reach, so a passage has the same sum wherever it stands.
    """
    reach = 1
    while reach < PASSAGE_WORDS:
        values = values[:-reach] + values[reach:]
        reach *= 2
    return values


def log_odds(toxic: np.ndarray, seen: np.ndarray, label: np.ndarray, prior: float = 10.0) -> np.ndarray:
    """How much likelier an n-gram is in toxic texts, drawn to 0 by ``prior`` average texts."""
    average = label.mean()
    return np.log((toxic + prior * average) / average) - np.log((seen - toxic + prior * (1 - average)) / (1 - average))


def train(texts: list[str], toxic: list[int], steps: int = 150, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together by gradient descent with momentum.

    Both classes weigh the same. Without examples of both, the model gives
    every text the same score below one half.
    """
    label = np.array(toxic, dtype=np.float64)
    if not len(label) or label.min() == label.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -1.0)
    vocabulary: dict[str, int] = {}
    docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]) for text in texts]
    tokens = np.concatenate(docs)
    passage_starts, doc_starts = passages_of([len(doc) for doc in docs])
    doc_of_passage = np.repeat(np.arange(len(docs)), np.diff(np.append(doc_starts, len(passage_starts))))
    # Passages by their start, with room for those that would start before the first or end after the last word.
    of_start = np.zeros(len(tokens) + PASSAGE_WORDS - 1)

    gram_of, word_of = ngrams_of(list(vocabulary))
    share = 1 / np.bincount(word_of)[word_of]
    order = np.argsort(word_of, kind="stable")
    per_word = np.split(gram_of[order], np.cumsum(np.bincount(word_of, minlength=len(vocabulary)))[:-1])
    seen, in_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for doc, y in zip(docs, label):
        own = np.unique(np.concatenate([per_word[w] for w in np.unique(doc)]))
        seen[own] += 1
        in_toxic[own] += y
    used = np.flatnonzero(seen >= LEAST_TEXTS)
    lean = log_odds(in_toxic[used], seen[used], label)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    kept = place[gram_of] >= 0
    gram_of, word_of, share = place[gram_of[kept]], word_of[kept], share[kept]

    # Embeddings start along the softmax's own direction by how much each
    # n-gram leans to one class, and move in proportion to it, so that rare
    # n-grams don't learn single texts by heart.
    rng = np.random.default_rng(seed)
    softmax, bias = rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    direction = softmax[:, 1] - softmax[:, 0]
    vectors = np.outer(lean * START, direction / (direction**2).sum())
    vectors += rng.normal(0, 0.01, vectors.shape)
    layers = [vectors, softmax, bias]
    pace = [np.zeros_like(layer) for layer in layers]
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    for step in range(steps):
        # With two classes the errors of both are opposite, so every gradient
        # is one number per word times the difference of the class weights.
        direction = softmax[:, 1] - softmax[:, 0]
        word_odds = np.bincount(word_of, (vectors @ direction)[gram_of] * share, len(vocabulary))
        passage_odds = passage_sums(word_odds[tokens])[passage_starts] / PASSAGE_WORDS
        top = np.maximum.reduceat(passage_odds, doc_starts)
        # At first all passages of a text count alike, later the worst one.
        pull = np.exp(passage_odds - top[doc_of_passage])
        pull /= np.add.reduceat(pull, doc_starts)[doc_of_passage]
        pooled = np.add.reduceat(pull * passage_odds, doc_starts) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(pooled, -50, 50))) - label) * weight
        of_start[passage_starts + PASSAGE_WORDS - 1] = pull * error[doc_of_passage] / PASSAGE_WORDS
        of_word = np.bincount(tokens, passage_sums(of_start), len(vocabulary))
        of_gram = np.bincount(gram_of, of_word[word_of] * share, len(used))
        toward = vectors.T @ of_gram
        gradients = [np.outer(of_gram * lean**2, direction), np.stack([-toward, toward], axis=1), np.array([-1, 1]) * error.sum()]
        for layer, speed, gradient, rate in zip(layers, pace, gradients, (RATE, 0.02, 0.2), strict=True):
            speed *= 0.9
            speed += 0.1 * gradient / (np.sqrt((gradient**2).sum()) + 1e-9)
            layer -= rate * speed * (1 - step / steps)
    odds = np.zeros(BUCKETS, np.float32)
    odds[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(odds, float(bias[1] - bias[0]))


def fit(labelled: DataFrame, max_rows: int = 3000) -> ToxicityModel:
    """Train on at most about ``max_rows`` rows of (doc_id, text, toxic).

    The rows are those whose hashed id falls below the share that gives
    ``max_rows``, so a rerun takes the same ones. Rows without a label are
    left out.
    """
    labelled = labelled.where("toxic IS NOT NULL")
    share = min(1.0, max_rows / max(1, labelled.count()))
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    rows = texts_of(labelled.where(ticket < share * 1_000_000), "doc_id", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text", "toxic"])
    return train(rows["text"].tolist(), rows["toxic"].astype(int).tolist())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every text; a NULL or empty text gets a score too."""

    def start():
        return lambda batch: {
            "doc_id": batch.column("doc_id"),
            "score": model.scores(batch.column("text").to_pylist()),
        }

    return map_batches(texts_of(docs, "doc_id"), start, "doc_id long, score double")
