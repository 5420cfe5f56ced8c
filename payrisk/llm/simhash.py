"""Groups of near-equal documents by the bits of their SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in few bits.
To find such pairs without comparing all, fingerprints meet at anchors: the
words of a covering code, chosen so that every fingerprint lies within a known
radius of one. Of two halves, one has at most half of the differing bits. In
each half, the first 23 bits are covered by the binary Golay code, whose
radius is 3, and the other nine stand for themselves. A fingerprint has its
home at the nearest anchor and visits all others within the radius plus the
bits allowed in one half. A near fingerprint must then visit its home, so
each anchor compares its homes with its visitors only.

Equal fingerprints are one entry throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payrisk.operators.components import component_roots
from payrisk.session import ensure_checkpoint_dir

#: Shingles whose hashes are counted at once, so that a very long text needs no more memory.
PIECE = 1 << 16
#: Generator polynomial of the binary Golay code of length 23.
_GOLAY = 0b101011100011


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][:len(words) - size + 1].tolist()
    ends = (ends[size - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), PIECE):
        shingles = map(line.__getitem__, map(slice, starts[k:k + PIECE], ends[k:k + PIECE]))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits): the SimHash of each text over its word shingles, as a signed 64-bit integer.

    A bit is set when over half of the shingles' XXH64 hashes (seed 42) have
    it. A text with fewer words than a shingle is one shingle; null and
    wordless texts have fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([_fingerprint(x or b"", shingle) for x in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words under division by the generator polynomial."""
    words = words.copy()
    for shift in range(11, -1, -1):
        words ^= np.where(words >> (shift + 11) & 1, _GOLAY << shift, 0)
    return words


def _patterns(most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Error patterns of up to ``most`` bits, sorted by syndrome and then weight; where each syndrome starts; weights."""
    found = np.array([sum(1 << k for k in bits) for n in range(most + 1) for bits in combinations(range(23), n)], np.int64)
    weight = np.bitwise_count(found).astype(np.int64)
    order = np.lexsort((weight, _syndromes(found)))
    return found[order], np.searchsorted(_syndromes(found[order]), np.arange(2049)), weight[order]


def _anchors(prints: DataFrame, most: int) -> DataFrame:
    """(anchor, bits, home) for each distinct fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, first, weight = _patterns(3 + most)
        flips = [np.array([sum(1 << k for k in bits) for bits in combinations(range(9), n)]) for n in range(most + 1)]
        for batch in batches:
            bits = batch.column("bits").to_numpy(zero_copy_only=False)
            for half in (0, 1):
                word = bits >> (32 * half) & 0xFFFFFFFF
                golay, rest = word & 0x7FFFFF, word >> 23
                syndrome = _syndromes(golay)
                n = first[syndrome + 1] - first[syndrome]
                row = np.repeat(np.arange(len(bits)), n)
                at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[syndrome], n)
                over = np.maximum(weight[at] - 3, 0)
                for flipped, masks in enumerate(flips):
                    near = np.flatnonzero(over + flipped <= most)
                    code, owner = golay[row[near]] ^ patterns[at[near]], row[near]
                    for mask in masks.tolist():
                        anchor = half << 32 | (rest[owner] ^ mask) << 23 | code
                        home = (weight[at[near]] <= 3) & (flipped == 0)
                        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(bits[owner]), pa.array(home)],
                                                         ["anchor", "bits", "home"])

    return prints.mapInArrow(run, "anchor long, bits long, home boolean")


def near_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents joined through fingerprints that differ in ``max_bits`` bits or fewer.

    component_id is the smallest doc_id that such links reach, the document's
    own included. Documents without words link with each other like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    visits = _anchors(prints.select("bits").distinct(), max_bits // 2).checkpoint()
    homes = visits.where("home").select("anchor", F.col("bits").alias("a"))
    links = homes.join(visits.select("anchor", F.col("bits").alias("b")), "anchor") \
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    roots = component_roots(links)
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first")) \
        .join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    named = classes.join(classes.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
