"""Toxicity scores from a factorization machine over hashed terms.

Terms are words in lower case and their first letters, so inflected and
compound insults count as well. Beside a weight for each term, the model has a
short vector per term; the product of two vectors is the weight of the pair.
It can so learn that two terms are toxic together though neither is alone.

Terms are screened first, which keeps the many words of a long text from
adding up to a verdict. A term enters the model if it occurs clearly more often
on one side of the labels. Toxic texts that the model then misses are searched
for words that are neutral alone, but telling where they meet. These enter as
well; their vectors start out alike, and learning decides what the pair weighs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payrisk.session import ensure_checkpoint_dir

_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5)
#: Words whose terms a task remembers.
_REMEMBERED = 500_000


def _terms(word: str) -> list[int]:
    """Hashed terms of a word: the word itself, an even number, and its prefixes, odd ones."""
    return [xxh64_intdigest(word) >> 2 << 1, *(xxh64_intdigest(word[:n]) >> 2 << 1 | 1 for n in _PREFIXES if len(word) >= n)]


class _Places(dict):
    """For each word, the places of its terms in the model, found on first use."""

    def __init__(self, terms: np.ndarray):
        self.places = {term: k for k, term in enumerate(terms.tolist())}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = tuple(self.places[t] for t in _terms(word) if t in self.places)
        return value

    def of(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for places in map(self.__getitem__, set(_WORD.findall((text or "").lower()))):
            if places:
                found.update(places)
        return sorted(found)


class FactorizationMachine:
    """P(toxic) = sigmoid(bias + sum of weights + sum over pairs of the product of their vectors)."""

    def __init__(self, terms: np.ndarray, pairs: list[tuple[int, int]] = (), factors: int = 4):
        """``pairs`` are places of terms that may matter together."""
        rng = np.random.default_rng(7)
        self.terms, self.bias = terms, 0.0
        self.weights, self.vectors = np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), factors))
        for pair in pairs:
            self.vectors[list(pair)] += rng.choice((-0.5, 0.5), factors)

    def raw(self, places: list[int]) -> float:
        v = self.vectors[places]
        total = v.sum(0)
        return self.bias + self.weights[places].sum() + 0.5 * (total @ total - (v * v).sum())

    def fit(self, rows: list[list[int]], labels: np.ndarray, rounds: int = 8, rate: float = 0.2, decay: float = 1e-4) -> None:
        """AdaGrad on the logistic loss, one row at a time in a fixed random order."""
        share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        seen_w, seen_v, seen_b = np.full(len(self.terms), 1e-2), np.full(self.vectors.shape, 1e-2), 1e-2
        rng = np.random.default_rng(11)
        for _ in range(rounds):
            for k in rng.permutation(len(rows)):
                places = rows[k]
                error = 1 / (1 + np.exp(-np.clip(self.raw(places), -30, 30))) - labels[k]
                seen_b += error * error
                self.bias -= rate * error / seen_b ** 0.5
                if places:
                    v = self.vectors[places]
                    by_w = error + decay * self.weights[places]
                    by_v = error * (v.sum(0) - v) + decay * v
                    seen_w[places] += by_w ** 2
                    seen_v[places] += by_v ** 2
                    self.weights[places] -= rate * by_w / seen_w[places] ** 0.5
                    self.vectors[places] -= rate * by_v / seen_v[places] ** 0.5


def telling_pairs(rows: list[np.ndarray], missed: np.ndarray, words: int, apart: float = 7.0, most: int = 500) -> list[tuple[int, int]]:
    """Pairs of the words 0 to ``words`` - 1 that are ``apart`` standard deviations more often in ``missed`` texts than their frequency gives.

    ``rows`` holds the words of each text. Either word alone must be at least
    three deviations less telling. The strongest ``most`` pairs are returned.
    """
    both, hits, share = np.zeros((words, words), np.float32), np.zeros((words, words), np.float32), missed.mean()
    for k in range(0, len(rows), 2000):
        found = np.zeros((len(rows[k:k + 2000]), words), np.float32)
        for row, own in zip(found, rows[k:k + 2000]):
            row[own] = 1
        both += found.T @ found
        bad = found[missed[k:k + 2000] > 0]
        hits += bad.T @ bad
    above = (hits - share * both) / np.sqrt(share * (1 - share) * np.maximum(both, 1))
    alone = np.diag(above).copy()
    telling = (above >= apart) & (hits >= 6) & (above >= np.maximum(alone[:, None], alone) + 3)
    a, b = np.nonzero(np.triu(telling, 1))
    return [(int(a[k]), int(b[k])) for k in np.argsort(-above[a, b], kind="stable")[:most]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column, sample: int = 20_000,
                 max_terms: int = 20_000, max_common: int = 2_000) -> FactorizationMachine:
    """Learn from at most ``sample`` labelled rows for which ``train`` is true.

    ``labels`` holds doc_id and toxic (0 or 1). The rows with the smallest
    hash of their id are taken. Screening keeps up to ``max_terms`` terms, and
    pairs are looked for among the ``max_common`` other words that most toxic
    texts hold, so what reaches the driver is bounded. Without labels of both
    kinds the model is constant.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    picked = labels.where(train & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("long").alias("toxic")) \
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` rows of two numbers are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, toxic = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                own = {t for w in set(_WORD.findall((text or "").lower())) for t in _terms(w)}
                found.update(own)
                if label:
                    toxic.update(own)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64()),
                                              pa.array((toxic[t] for t in found), pa.int64())], ["term", "n", "toxic"])

    rows, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not rows or toxic in (0, rows):
        model = FactorizationMachine(np.empty(0, np.int64))
        model.bias = -30.0 if not toxic else 30.0
        return model
    share = toxic / rows
    # How many standard deviations a term's toxic documents lie from what its frequency alone would give.
    apart = F.abs(F.col("toxic") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    terms = texts.mapInArrow(count, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")) \
        .where("n >= 3").select("term", "toxic", apart.alias("apart")).checkpoint()
    known = [r.term for r in terms.where("apart >= 5").orderBy(F.desc("apart"), "term").limit(max_terms).collect()]
    common = [r.term for r in terms.where("apart < 5 and toxic >= 6 and term % 2 = 0").orderBy(F.desc("toxic"), "term").limit(max_common).collect()]
    every = np.array([*known, *common], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places(every)
        for batch in batches:
            found = (np.array(places.of(text), np.uint32).tobytes() for text in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "places"])

    found = [(r.toxic, np.frombuffer(r.places, np.uint32).astype(np.int64)) for r in texts.mapInArrow(place, "toxic long, places binary").collect()]
    # In an order of their own, so that reruns learn the same.
    found.sort(key=lambda row: (row[0], row[1].tolist()))
    rows, toxic = [row for _, row in found], np.array([label for label, _ in found], float)
    singles, model = [row[row < len(known)].tolist() for row in rows], FactorizationMachine(every[:len(known)])
    model.fit(singles, toxic)
    missed = np.array([label > 0 and model.raw(row) < 0 for row, label in zip(singles, toxic)], float)
    pairs = telling_pairs([row[row >= len(known)] - len(known) for row in rows], missed, len(common)) if missed.any() and common else []
    if pairs:
        kept = [*range(len(known)), *sorted({len(known) + k for pair in pairs for k in pair})]
        now_at = np.full(len(every), -1)
        now_at[kept] = range(len(kept))
        model = FactorizationMachine(every[kept], [tuple(int(now_at[len(known) + k]) for k in pair) for pair in pairs])
        model.fit([[k for k in now_at[row].tolist() if k >= 0] for row in rows], toxic)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row: the probability that the whole text is toxic. A null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places(model.terms)
        for batch in batches:
            raw = np.array([model.raw(places.of(text)) for text in batch.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
