"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of their hashed two- and three-letter sequences.
The regression is trained with follow-the-regularised-leader and elastic-net
penalties, which leave most weights at zero. A temperature, fitted on training
rows that the regression did not see, turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 14


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Buckets of the text's letter sequences and their log counts, or None for a text without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    # Runs of anything but letters become one space.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.r_[np.uint32(32), np.where(letter, points, 32)[keep], np.uint32(32)].astype(np.uint32)
    two = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + points[2:]
    counts = np.bincount(np.concatenate([two, three]) * np.uint32(0x27D4EB2F) >> np.uint32(18), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, np.log1p(counts[found])


class LanguageModel:
    """Weights per bucket and language, inverse document frequencies and a temperature."""

    def __init__(self, languages: list[str], rarity: np.ndarray):
        self.languages, self.rarity, self.temperature = languages, rarity, 1.0
        self.weights = np.zeros((BUCKETS, len(languages)))

    def scaled(self, features: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, counts = features
        x = counts * self.rarity[found]
        return found, x / max(np.linalg.norm(x), 1e-12)

    def chances(self, found: np.ndarray, x: np.ndarray) -> np.ndarray:
        raw = x @ self.weights[found] / self.temperature
        out = np.exp(raw - raw.max())
        return out / out.sum()

    def fit(self, rows: list[tuple], labels: np.ndarray, rounds: int = 3, rate: float = 2.0, l1: float = 0.02, l2: float = 0.05) -> None:
        """Follow the regularised leader, keeping every fifth row for the temperature."""
        rows = [self.scaled(x) for x in rows]
        held = np.arange(len(rows)) % 5 == 4
        pull, seen = np.zeros_like(self.weights), np.zeros_like(self.weights)
        rng = np.random.default_rng(3)
        for _ in range(rounds):
            for k in rng.permutation(np.flatnonzero(~held)):
                found, x = rows[k]
                error = self.chances(found, x)
                error[labels[k]] -= 1
                slope = x[:, None] * error
                before = np.sqrt(seen[found])
                seen[found] += slope ** 2
                after = np.sqrt(seen[found])
                pull[found] += slope - (after - before) / rate * self.weights[found]
                z = pull[found]
                self.weights[found] = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + after) / rate + l2))
        if held.any():
            loss = {}
            for self.temperature in np.geomspace(0.02, 5, 40):
                loss[self.temperature] = -sum(np.log(max(self.chances(*rows[k])[labels[k]], 1e-12)) for k in np.flatnonzero(held))
            self.temperature = min(loss, key=loss.get)


def fit_languages(docs: DataFrame, train: Column, sample: int = 3000) -> LanguageModel:
    """Learn from at most ``sample`` rows with a language for which ``train`` is true, those with the smallest hash of their id."""
    picked = docs.where(train & F.col("lang").isNotNull()).select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(i, lang, f[0].astype(np.uint16).tobytes(), f[1].astype(np.float32).tobytes()) for i, lang, f in
                   zip(batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist(), map(_features, batch.column("text").to_pylist())) if f]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.string(), pa.binary(), pa.binary()))],
                                             ["doc_id", "lang", "found", "counts"])

    # At most ``sample`` ids are broadcast, and as many feature rows reach the driver.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(picked), "doc_id").select("doc_id", "lang", "text")
    rows = sorted(texts.mapInArrow(run, "doc_id long, lang string, found binary, counts binary").collect(), key=lambda r: (hash(r.doc_id) * 0x9E3779B1 % (1 << 32), r.lang))
    features = [(np.frombuffer(r.found, np.uint16).astype(np.int64), np.frombuffer(r.counts, np.float32)) for r in rows]
    holds = np.zeros(BUCKETS)
    for found, _ in features:
        holds[found] += 1
    model = LanguageModel(sorted({r.lang for r in rows}), np.log((1 + len(rows)) / (1 + holds)) + 1)
    if rows:
        model.fit(features, np.array([model.languages.index(r.lang) for r in rows]))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, text, the ``carry`` columns, lang_pred and score (its probability) for every row.

    A text that is null or has no letter gets ``und`` with score 0, as does any text if no language was learned.
    """
    rows = docs.select("doc_id", "text", *carry)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for features in map(_features, batch.column("text").to_pylist()):
                chances = model.chances(*model.scaled(features)) if features and model.languages else np.zeros(1)
                names.append(model.languages[int(chances.argmax())] if chances.any() else UNKNOWN)
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")
