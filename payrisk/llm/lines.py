"""Removal of lines that an earlier document already holds.

Every line of at least ten characters becomes a row of 128-bit hash, document
and place. The rows are range-partitioned on all of these, so that a line
which a third of all documents hold is spread over many tasks, and sorted by
them, so that each task meets the first document of a line before the others.
A task reads its rows as a stream and passes on only the places of later
documents; what it has to know of a line that began in an earlier partition
comes from a table with one row per partition. The places of each document
then form a compressed bitmap of the lines to keep. Texts take no part in any
of this: they meet their bitmaps at the end.

Lines are compared without white space at both ends and without regard to the
letter case of A to Z. Null texts count as one empty line. Rows without an id
come after all others; rows that share an id count as one document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from payrisk.llm.blocks import texts_of
from payrisk.session import ensure_checkpoint_dir

#: Shorter lines, in characters, are never removed.
LEAST_LENGTH = 10
NO_ID = 2**63 - 1
_HASH = ("high", "low")


def line_key(line: bytes) -> bytes | None:
    """What a line is compared by; None if it is too short."""
    key = line.strip().lower()
    if len(key) < LEAST_LENGTH or len(key) < 4 * LEAST_LENGTH and len(key.decode(errors="replace")) < LEAST_LENGTH:
        return None
    return key


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_doc``, its id or the last one, and ``_text``, 31 bits that tell apart texts that share an id."""
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                             "_text": F.shiftrightunsigned(F.xxhash64("text"), 33)})


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(high, low, doc, place) of each line; a place is the text's 31 bits and the line's number."""
    for batch in batches:
        digests, places, counts = [], [], []
        for text, start in zip(texts_of(batch), batch.column("_text").to_pylist()):
            before = len(places)
            for n, line in enumerate(text.split(b"\n"), start << 32):
                if (key := line_key(line)) is not None:
                    digests.append(xxh3_128_digest(key))
                    places.append(n)
            counts.append(len(places) - before)
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        docs = np.repeat(batch.column("_doc").to_numpy(), counts)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (hashes[:, 0], hashes[:, 1], docs, places)],
                                         [*_HASH, "doc", "place"])


def _started_earlier(ranged: DataFrame) -> dict[int, tuple[int, int, int]]:
    """By partition, the line that its first rows go on with, and that line's first document."""
    edges = ranged.groupBy("part").agg(F.min(F.struct(*_HASH, "doc")).alias("first"), F.max(F.struct(*_HASH, (-F.col("doc")).alias("doc"))).alias("last"))
    known, line = {}, None
    for part, first, last in sorted(edges.collect()):
        if line and line[:2] == first[:2]:
            known[part] = line
        if not line or line[:2] != last[:2]:
            line = (last.high, last.low, -last.doc)
    return known


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, place) of every line that a document with a smaller id holds as well."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _with_row_key(docs.select("doc_id", "text")).drop("doc_id").mapInArrow(_line_rows, "high long, low long, doc long, place long")
    order = [*_HASH, "doc", "place"]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    known = _started_earlier(ranged)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = None
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, doc, place, part = (c.to_numpy() for c in batch.columns)
            line = line or known.get(int(part[0]))
            starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
            first = doc[starts]
            if line and line[:2] == (high[0], low[0]):
                first[0] = line[2]
            line = (int(high[-1]), int(low[-1]), int(first[-1]))
            again = doc > np.repeat(first, np.diff(np.r_[starts, len(doc)]))
            again[1:] &= (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])  # copies of a whole row ask for the same
            yield pa.RecordBatch.from_arrays([pa.array(doc[again]), pa.array(place[again])], ["doc", "place"])

    return ranged.mapInArrow(later, "doc long, place long")


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bitmap per text from its sorted places; a text's places may reach over several batches."""
    def bitmap(lines: np.ndarray) -> bytes:
        keep = np.ones(-(-(int(lines[-1]) + 1) // 8) * 8, np.bool_)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes(), wbits=-15)

    held = np.empty((2, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
        texts = held[1] >> 32
        starts = np.flatnonzero(np.r_[True, (held[0, 1:] != held[0, :-1]) | (texts[1:] != texts[:-1])][:held.shape[1]])
        if len(starts) > 1:
            ready = starts[:-1]
            yield _packed(held[0, ready], texts[ready], [bitmap(x & 0xFFFFFFFF) for x in np.split(held[1, :starts[-1]], ready[1:])])
            held = held[:, starts[-1]:]
    if held.shape[1]:
        yield _packed(held[0, :1], held[1, :1] >> 32, [bitmap(held[1] & 0xFFFFFFFF)])


def _packed(docs: np.ndarray, texts: np.ndarray, keep: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(texts), pa.array(keep, pa.binary())], ["_doc", "_text", "keep"])


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """(_doc, _text, keep) for every text that loses lines.

    ``keep`` has a bit for each line up to the last one that goes, filled up
    to whole bytes and compressed with raw deflate; all lines after that stay.
    """
    places = repeated_lines(docs).withColumn("_text", F.shiftright("place", 32))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(n, "doc", "_text").sortWithinPartitions("doc", "place").select("doc", "place") \
        .mapInArrow(_bitmaps, "_doc long, _text long, keep binary")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): each text without the lines that an earlier document holds.

    ``n_lines`` counts the lines before. What is left is joined by line
    breaks; a text that loses all its lines is empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keep in zip(texts_of(batch), batch.column("keep").to_pylist()):
                n_lines.append(text.count(b"\n") + 1)
                n_dropped.append(0)
                if keep is not None:
                    lines = text.split(b"\n")
                    stays = np.ones(len(lines), np.bool_)
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep, wbits=-15), np.uint8))[:len(lines)]
                    stays[:len(bits)] = bits
                    n_dropped[-1] = len(lines) - int(stays.sum())
                    text = b"\n".join(compress(lines, stays.tolist()))
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                                              pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    rows = _with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return rows.join(keep_bitmaps(docs), ["_doc", "_text"], "left").select("doc_id", "text", "keep") \
        .mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")
