"""License notices found by conditional compression.

Notices are reworded, wrapped and commented, so they are looked for in blocks
of words rather than in lines. A block becomes a candidate for a wording when
it shares so many pairs of neighbouring words with it that at most a quarter
of the wording can differ: each changed word breaks two pairs. That test goes
over every text and misses no such block.

Each candidate block is compressed alone and with the wording as a raw
zstandard dictionary. Where blocks overlap, the wording that saves most is the
likeliest source. It is confirmed by comparing the words, which also decides
between wordings that save about the same, and the differences are returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.license_texts import TAGGED, WORDINGS

NOTICES = [*WORDINGS, *((name, f"SPDX-License-Identifier: {name}") for name in TAGGED)]
#: Of wordings that save at least this share of the most, the one with the fewest changes is taken.
CLOSE = 0.9
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_FOUND = ("doc_id long, line int, last_line int, license string, saved double, exact boolean, differences array<string>, wording string")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def _parts(word: str) -> set[str]:
    return {part.removesuffix(".0") for part in word.lower().split("-")}


def _named_by(name: str) -> set[str]:
    """The parts of an identifier that tell its license from others, and so can't differ in a notice."""
    parts = _parts(name) - {"or", "later", "only"}
    return {"bsd"} if "bsd" in parts else parts


def _differences(notice: list[str], block: list[str]) -> tuple[int, int, int, list[str], set[str]]:
    """Where the notice fits the block best: first word, end, changed words, the changes and the notice's words that are gone."""
    steps = SequenceMatcher(None, notice, block, autojunk=False).get_opcodes()
    same = [s for s in steps if s[0] == "equal"]
    if not same:
        return 0, 0, len(notice), [], set(notice)
    begin, end = same[0][3], same[-1][4]
    out, changed, gone = [], 0, set()
    for kind, a, b, c, d in steps:
        c, d = max(c, begin), min(d, end)
        if kind != "equal" and (b > a or d > c):
            changed += max(b - a, d - c)
            gone.update(notice[a:b])
            out.append(f"{' '.join(notice[a:b])} -> {' '.join(block[c:d])}")
    return begin, end, changed, out, gone


class _Wording:
    """A notice with its compressor, and how many of its word pairs a block must hold."""

    def __init__(self, name: str, text: str, most_changed: float):
        self.name, self.words, self.named_by = name, _words(text), _named_by(name)
        self.spare = int(most_changed * len(self.words))
        self.least_pairs = max(1, len(self.words) - 1 - 2 * self.spare)
        self.compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def blocks(self, places: list[int], size: int) -> Iterator[tuple[int, int]]:
        """First word and end of each block with enough pairs; ``places`` are those of the pairs, ascending."""
        reach, k = len(self.words) + self.spare, 0
        while k + self.least_pairs <= len(places):
            if places[k + self.least_pairs - 1] - places[k] < reach:
                begin, end = max(0, places[k] - self.spare), min(size, places[k] + reach + self.spare)
                yield begin, end
                # The next one may begin where this one ends, with both of them shortened.
                after = places[k] + max(1, len(self.words) - 2 * self.spare)
                while k < len(places) and places[k] < after:
                    k += 1
            else:
                k += 1


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, most_changed: float = 0.25) -> DataFrame:
    """One row per notice in a document, repeated ones included.

    Columns: doc_id, line and last_line (from 0), license, saved (share of the
    compressed block that the notice's wording saves), exact, differences
    ("notice words -> block words") and wording, as the document has it. At
    most ``most_changed`` of a notice's words differ. Null texts have none.
    Texts are read whole, however long; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = zstandard.ZstdCompressor()
        wordings = [_Wording(name, text, most_changed) for name, text in notices]
        pairs: dict[tuple[str, str], list[int]] = {}
        for k, wording in enumerate(wordings):
            for pair in set(zip(wording.words, wording.words[1:])):
                pairs.setdefault(pair, []).append(k)

        def candidates(text: str, words: list[str]) -> list[tuple]:
            """(bytes saved, share saved, wording, first word, end, changed words, differences) of every confirmed block."""
            places: dict[int, list[int]] = {}
            for at, pair in enumerate(zip(words, words[1:])):
                if pair in pairs:
                    for k in pairs[pair]:
                        places.setdefault(k, []).append(at)
            enough = {k: own for k, own in places.items() if len(own) >= wordings[k].least_pairs}
            if not enough:
                return []
            spans, found = [m.span() for m in _WORD.finditer(text)], []
            for k, own in enough.items():
                wording = wordings[k]
                for a, b in wording.blocks(own, len(words)):
                    raw = text[spans[a][0]:spans[b - 1][1]].lower().encode()
                    size = len(alone.compress(raw))
                    saved = size - len(wording.compressor.compress(raw))
                    begin, end, changed, differences, gone = _differences(wording.words, words[a:b])
                    if changed <= wording.spare and not any(wording.named_by & _parts(word) for word in gone):
                        found.append((saved, saved / size, wording, a + begin, a + end, changed, differences, spans))
            return found

        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = candidates(text, _words(text)) if text else []
                found.sort(key=lambda x: (-x[0], x[5], x[2].name))
                while found:
                    over = [x for x in found if x[3] < found[0][4] and found[0][3] < x[4]]
                    _, share, wording, begin, end, changed, differences, spans = min(
                        (x for x in over if x[0] >= CLOSE * found[0][0]), key=lambda x: (x[5], -x[0], x[2].name))
                    a, b = spans[begin][0], spans[end - 1][1]
                    line = text.count("\n", 0, a)
                    rows.append((doc_id, line, line + text.count("\n", a, b), wording.name, share, not changed, differences, text[a:b]))
                    found = [x for x in found if x[3] >= end or x[4] <= begin]
            types = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.bool_(), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)],
                                             [part.split()[0] for part in _FOUND.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _FOUND)
