"""Quality rules that measure how much of a text repeats itself.

The words of each text are sorted by their suffixes. Neighbours in that order
share the longest common prefixes, and every interval of such prefixes is a
maximal repeated substring. The union of all their places gives the share of
the text that is repeated, the longest prefix the longest repeat; a text over
either limit is rejected.

The base rule already drops texts with over half of their words in repeated
three-word sequences, and with them any passage of over a quarter of the text
that was pasted twice. The limits here lie well below that, for texts that
are mostly new but hold pasted passages.

Many texts are sorted together, their words kept apart by document, so that
the work is a few array operations per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Repeats shorter than this many words are ordinary phrases.
SHORTEST = 10
#: Words sorted at once, unless one text has more.
BATCH_WORDS = 400_000
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


def _suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... symbols, until all differ.

    A rank is the place of the first suffix with the same beginning. ``ends``
    is, for each suffix, where its text ends; no two texts share a symbol.
    """
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    start = np.r_[True, ordered[1:] != ordered[:-1]] if len(order) else np.empty(0, bool)
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.maximum.accumulate(np.where(start, np.arange(len(order)), 0))
    levels, length = [rank], 1
    tied = order[~(start & np.r_[start[1:], True])]
    while len(tied):
        old, after = rank[tied], tied + length
        key = np.where(after < ends[tied], rank[np.minimum(after, len(rank) - 1)] + 1, 0)
        by = np.argsort(old * (len(rank) + 1) + key, kind="stable")
        tied, old, key = tied[by], old[by], key[by]
        place = np.arange(len(tied))
        group = np.r_[True, old[1:] != old[:-1]]
        start = group | np.r_[True, key[1:] != key[:-1]]
        within = place - np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[tied] = old + np.maximum.accumulate(np.where(start, place, 0)) - place + within
        levels.append(rank)
        length *= 2
        tied = tied[~(start & np.r_[start[1:], True])]
    return levels


def _shared(levels: list[np.ndarray], ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b."""
    done = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + done, b + done
        inside = (x < ends[a]) & (y < ends[b])
        top = len(ends) - 1
        done += np.where(inside & (levels[k][np.minimum(x, top)] == levels[k][np.minimum(y, top)]), 1 << k, 0)
    return done


def _measure(texts: list[str]) -> dict[str, np.ndarray]:
    words = [text.encode().split() for text in texts]
    sizes = np.array([len(x) for x in words], np.int64)
    vocabulary: dict[bytes, int] = {}
    ids = np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for x in words for w in x), np.int64, sizes.sum())
    doc = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)[doc]
    levels = _suffix_ranks(doc * max(1, len(vocabulary)) + ids, ends)
    n = len(ids)

    def per_text(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Words of each text that the spans cover."""
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + lengths, -1)
        return np.bincount(doc, np.cumsum(change)[:-1] > 0, len(texts)).astype(np.int64)

    three = np.flatnonzero(np.arange(n) + 3 <= ends)
    if len(levels) > 1 and len(three):
        _, at, count = np.unique(levels[1][three] * (n + 1) + levels[0][three + 2], return_inverse=True, return_counts=True)
        three = three[count[at] > 1]
    else:
        three = three[:0]
    order = np.argsort(levels[-1])
    a, b = order[:-1], order[1:]
    begin = levels[min(3, len(levels) - 1)]
    near = begin[a] == begin[b]
    a, b = a[near], b[near]
    shared = _shared(levels, ends, a, b) if len(a) else np.zeros(0, np.int64)
    repeat = np.zeros(n, np.int64)
    np.maximum.at(repeat, a, shared)
    np.maximum.at(repeat, b, shared)
    long = np.flatnonzero(repeat >= SHORTEST)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc[long], repeat[long])
    lines = [[x for x in text.split("\n") if x.strip(_SPACES)] for text in texts]
    return {
        "n_words": sizes,
        "word_chars": np.array([len(t) - sum(map(t.count, _SPACES)) for t in texts], np.int64),
        "n_symbols": np.array([sum(map(t.count, _SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": per_text(three, np.full(len(three), 3)),
        "repeated_words": per_text(long, repeat[long]),
        "longest_repeat": longest,
    }


def judge_repetition(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.2, longest: float = 0.075) -> DataFrame:
    """Measures of every text and whether to keep it.

    base_failed: fewer than ``least_words`` words, or over half of them in
    three-word sequences that occur again. kept: not base_failed, at most
    ``most_repeated`` of the words lie in repeats of ten or more words, and no
    repeat is longer than the share ``longest`` of the text. With a fifth repeated, about a tenth of
    the text is surplus copies. One long passage is a surer sign of pasting than several short ones, so
    it is rejected from 15 % of the text in two copies. Null texts have no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            begin, size = 0, 0
            for k, text in enumerate(texts):
                size += len(text) // 6
                if size >= BATCH_WORDS or k == len(texts) - 1:
                    found = _measure(texts[begin:k + 1])
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, k + 1 - begin), *map(pa.array, found.values())],
                                                     ["doc_id", *found])
                    begin, size = k + 1, 0

    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeated_words long, longest_repeat long")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = (F.col("repeated_words") <= most_repeated * F.col("n_words")) & (F.col("longest_repeat") <= longest * F.col("n_words"))
    return measured.select("*", failed.alias("base_failed"), (~failed & good).alias("kept"))
