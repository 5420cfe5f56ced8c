"""Removal of passages that an earlier document already holds.

A passage is a run of ``window`` words. Three steps find every one that
occurs again:

1. Confirm recurring phrases. Of every passage, the phrase of ten words with
   the smallest hash stands for it. Two equal passages have the same phrase,
   wherever they lie, so a passage that recurs has a phrase that recurs.
2. Compile the phrases that recur into Aho-Corasick automata, one or more for
   each block of documents with the phrases that this block holds, and read
   all its documents through them. Only passages around a phrase found so
   can be repeats.
3. Compare those passages across all documents by a 64-bit hash of their
   words, and remove the ones that an earlier document holds.

Every distinct phrase or passage leaves a block of documents once, however
often it occurs there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.blocks import (WordHashes, doc_ids_of, joined, joined_keys, mix, pack, pack_keys, packed, per_block, reduce_by_key,
                                shard_slices, text_blocks, texts_of, unpacked)

PHRASE = 10
#: Phrases in one automaton. They have up to a million words, which takes a thousand characters for each half.
AUTOMATON = 100_000
_FOUND = "shard int, block int, keys binary, first binary, last binary"
_ROWS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("first", pa.binary()), ("last", pa.binary())])


def _runs(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` consecutive keys, by doubling."""
    if len(keys) < size:
        return keys[:0]
    out, done, power, length = None, 0, keys, 1
    while done < size:
        if size & length:
            n = len(power) - done
            out = power if out is None else mix(out[:n], power[done:])
            done += length
        if done < size:
            power = mix(power[:-length], power[length:])
            length *= 2
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, by doubling."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[:len(values) - width + length], values[width - length:]) if width > length else values


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the words marked in ``gone``; everything between the others stays as it is.

    A cut leaves the line breaks before or after it, whichever are more, and the next line's indent.
    """
    if gone.all():
        return b""
    spans = [m.span() for m in re.finditer(rb"\S+", text)]
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
    out, done = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        before = text[spans[a - 1][1] if a else 0:spans[a][0]]
        after = text[spans[b - 1][1]:spans[b][0] if b < len(spans) else len(text)]
        breaks = after if a and after.count(b"\n") > before.count(b"\n") else before
        between = breaks[:breaks.rfind(b"\n") + 1] + after[after.rfind(b"\n") + 1:] if b"\n" in after else before
        out += [text[done:spans[a][0] - len(before)], after if b == len(spans) else between]
        done = spans[b - 1][1] + len(after)
    return b"".join([*out, text[done:]])


class _Block:
    """The words of a block's documents, end to end."""

    def __init__(self, table: pa.Table, window: int):
        self.words = [text.split() for text in texts_of(table)]
        self.sizes = np.array([len(x) for x in self.words], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.ids = doc_ids_of(table)
        self.keys = WordHashes().of([w for words in self.words for w in words])
        self.doc = np.repeat(np.arange(len(self.words)), self.sizes)
        #: Starts of passages that end in the same document.
        self.starts = np.flatnonzero(np.arange(len(self.keys)) + window <= self.ends[self.doc])
        self.window = window

    def phrases(self) -> np.ndarray:
        """The key of the phrase that stands for the passage at each of ``starts``."""
        if not len(self.starts):
            return self.keys[:0]
        return _smallest(_runs(self.keys, PHRASE), self.window - PHRASE + 1)[self.starts]

    def near(self, recurring: np.ndarray) -> np.ndarray:
        """Starts of the passages that hold a recurring phrase, as the automata find them."""
        if not len(recurring) or not len(self.starts):
            return self.starts[:0]
        phrases, recurring = _runs(self.keys, PHRASE), np.sort(recurring)
        same = np.flatnonzero(recurring[np.minimum(np.searchsorted(recurring, phrases), len(recurring) - 1)] == phrases)
        places = same[np.unique(phrases[same], return_index=True)[1]]
        begins = self.ends[self.doc] - self.sizes[self.doc]
        change = np.zeros(len(self.keys) + 1, np.int64)
        for k in range(0, len(places), AUTOMATON):
            text = self._letters(places[k:k + AUTOMATON])
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for place in places[k:k + AUTOMATON].tolist():
                automaton.add_word(text[2 * place:2 * (place + PHRASE)])
            automaton.make_automaton()
            last = np.fromiter((at for at, _ in automaton.iter(text)), np.int64) // 2
            first = last + 1 - PHRASE
            inside = first >= begins[last]  # else it reaches over two documents
            np.add.at(change, np.maximum(last[inside] + 1 - self.window, begins[last[inside]]), 1)
            np.add.at(change, first[inside] + 1, -1)
        return self.starts[np.cumsum(change)[self.starts] > 0]

    def _letters(self, places: np.ndarray) -> str:
        """All words of the block as two characters each, which name the words of the phrases at ``places``; all others are NUL.

        An automaton looks through a state's followers one by one. With two
        characters per word, even its first state has few. The second ones
        are from a range of their own, so that no match begins inside a word.
        """
        known = np.unique(self.keys[(places[:, None] + np.arange(PHRASE)).ravel()])
        at = np.minimum(np.searchsorted(known, self.keys), len(known) - 1)
        base = int(len(known) ** 0.5) + 1
        letters = np.stack([at // base + 1, at % base + base + 2], axis=1)
        letters[known[at] != self.keys] = 0
        return letters.astype("<u4").tobytes().decode("utf-32-le")


def remove_repeats(docs: DataFrame, window: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every passage of ``window`` words that a document with a smaller id holds as well.

    Returns doc_id, the ``carry`` columns, text (with its line breaks and
    indents; unchanged if nothing was cut), n_words and n_removed. Passages are judged on the texts as given.
    Null texts have no words; rows without an id come after all others, and
    rows that share an id count as one document, so they don't empty each other.
    """
    if window < PHRASE:
        raise ValueError(f"window must be at least {PHRASE} words")
    kept = F.struct(*(F.col(c) for c in carry)) if carry else F.lit(None).cast("struct<x:int>")
    rows = docs.select("doc_id", "text", kept.alias("carried"))
    carried = rows.schema["carried"].dataType.simpleString()
    texts, shards = text_blocks(rows, extra=["carried"])

    def spread(block: int, keys: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
        distinct, first = reduce_by_key(keys, ids, np.minimum)
        last = reduce_by_key(keys, ids, np.maximum)[1]
        for shard, cut in shard_slices(distinct, shards):
            yield shard, block, pack_keys(distinct[cut]), pack(first[cut]), pack(last[cut] > first[cut])

    def phrases(table: pa.Table) -> pa.Table:
        texts = _Block(unpacked(table), window)
        return packed(list(spread(table.column("block")[0].as_py(), texts.phrases(), texts.ids[texts.doc[texts.starts]])), _ROWS)

    def recurring(table: pa.Table) -> pa.Table:
        """To each block, those of its keys that two documents hold, and the first of these."""
        keys, lengths = joined_keys(table)
        first, several = joined(table, "first", np.int64)[0], joined(table, "last", np.bool_)[0]
        distinct, place = np.unique(keys, return_inverse=True)
        low, high = np.full(len(distinct), 2**63 - 1), np.full(len(distinct), -2**63)
        np.minimum.at(low, place, first)
        np.maximum.at(high, place, first)
        again = (low < high) | (np.bincount(place, several) > 0)
        rows, begin = [], 0
        for block, n in zip(table.column("block").to_pylist(), lengths.tolist()):
            at = place[begin:begin + n]
            begin += n
            at = at[again[at]]
            rows.append((None, block, pack_keys(distinct[at]), pack(low[at]), None))
        return packed(rows, _ROWS)

    def passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Block(unpacked(table), window)
        starts = texts.near(joined_keys(answers)[0])
        keys = _runs(texts.keys, window)[starts]
        return packed(list(spread(table.column("block")[0].as_py(), keys, texts.ids[texts.doc[starts]])), _ROWS)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = unpacked(table)
        texts = _Block(table, window)
        keys, first = joined_keys(answers)[0], joined(answers, "first", np.int64)[0]
        drop = np.zeros(len(texts.keys) + 1, np.int64)
        if len(keys) and len(texts.starts):
            order = np.argsort(keys)
            keys, first = keys[order], first[order]
            own = _runs(texts.keys, window)[texts.starts]
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = texts.starts[(keys[at] == own) & (first[at] < texts.ids[texts.doc[texts.starts]])]
            drop[hit] += 1
            drop[hit + window] -= 1
        dropped = np.cumsum(drop)[:-1] > 0
        out, n_removed = [], []
        for text, size, end in zip(table.column("text").cast(pa.binary()).to_pylist(), texts.sizes.tolist(), texts.ends.tolist()):
            gone = dropped[end - size:end]
            n_removed.append(int(gone.sum()))
            out.append(_without(text, gone) if n_removed[-1] else text)
        return pa.table({"doc_id": table.column("doc_id"), "carried": table.column("carried"),
                         "text": pa.array(out, pa.binary()).cast(pa.string()), "n_words": texts.sizes,
                         "n_removed": pa.array(n_removed, pa.int64())})

    confirmed = texts.groupBy("block").applyInArrow(phrases, _FOUND).groupBy("shard").applyInArrow(recurring, _FOUND)
    compared = per_block(texts, confirmed, passages, _FOUND).groupBy("shard").applyInArrow(recurring, _FOUND)
    result = per_block(texts, compared, cut, f"doc_id long, carried {carried}, text string, n_words long, n_removed long")
    return result.select("doc_id", *(F.col("carried")[c].alias(c) for c in carry), "text", "n_words", "n_removed")
