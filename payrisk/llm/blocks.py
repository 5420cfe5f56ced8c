"""Documents in blocks of bounded text, and keys looked up across all blocks.

Several text operators need a global fact about each word or phrase of a
document: how often it occurs anywhere, or in which document first. Sending
one row per word would shuffle far more bytes than the text itself holds.
Here each block of documents sends every distinct key once, packed into one
binary array per shard of the key space; a shard combines what all blocks
sent and answers each of them with an array in the same order. A key that
fills a third of the text is therefore still one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 64


class WordHashes(dict):
    """64-bit hash of each word, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, extra: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """(block, rows) and the number of blocks, a power of two.

    ``rows`` holds doc_id, text and the ``extra`` columns of part of a block,
    compressed together, which takes a third less room in the shuffle than
    single rows; ``unpacked`` reads them. Blocks hold about ``block_bytes`` of text
    each; there are at least 64, so that small inputs are spread as well. Rows
    are dealt by a hash of id and text, so a missing or repeated id does not
    fill one block.
    """
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(LEAST_BLOCKS, 1 << int(volume // block_bytes).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            order = np.argsort(blocks, kind="stable")
            found, starts = np.unique(blocks[order], return_index=True)
            data = []
            for rows in np.split(order, starts[1:]) if len(found) else []:
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
                    stream.write(batch.take(pa.array(rows)))
                data.append(out.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(data, pa.binary())], ["block", "rows"])

    block = F.xxhash64("doc_id", "text").bitwiseAND(n - 1).cast("int").alias("block")
    rows = docs.select(block, F.col("doc_id").cast("long").alias("doc_id"), "text", *extra)
    return rows.mapInArrow(run, "block int, rows binary"), n


def unpacked(table: pa.Table) -> pa.Table:
    """The documents of a block, from the rows that ``text_blocks`` made."""
    return pa.concat_tables(pa.ipc.open_stream(x).read_all() for x in table.column("rows").to_pylist()).combine_chunks()


def pack(values: np.ndarray) -> bytes:
    """An array compressed with equal bytes of all numbers side by side, so that unused ones cost nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, len(planes) // size).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the distance from each to the next."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def texts_of(table: pa.Table) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in table.column("text").cast(pa.binary()).to_pylist()]


def doc_ids_of(table: pa.Table) -> np.ndarray:
    """Ids as int64; a null id sorts after all others."""
    return np.array([2**63 - 1 if x is None else x for x in table.column("doc_id").to_pylist()], np.int64)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit key for each ordered pair of keys."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shard_slices(keys: np.ndarray, shards: int, bits: int = 64) -> Iterator[tuple[int, slice]]:
    """The slice of sorted keys of ``bits`` bits that each shard is responsible for, empty ones left out."""
    width = bits - (shards.bit_length() - 1)
    cuts = np.searchsorted(keys >> np.uint64(width), np.arange(shards + 1, dtype=np.uint64))
    for shard in np.flatnonzero(np.diff(cuts)):
        yield int(shard), slice(int(cuts[shard]), int(cuts[shard + 1]))


def reduce_by_key(keys: np.ndarray, values: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the values of each combined by ``how``."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], how.reduceat(values[order], starts)


def joined(table: pa.Table, column: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays packed in a binary column, end to end, and the length of each."""
    parts = [unpack(x, dtype) for x in table.column(column).to_pylist()]
    return (np.concatenate(parts) if parts else np.empty(0, dtype)), np.array([len(x) for x in parts], np.int64)


def joined_keys(table: pa.Table, column: str = "keys") -> tuple[np.ndarray, np.ndarray]:
    """As ``joined``, for columns of ``pack_keys``."""
    parts = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table.column(column).to_pylist()]
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), np.array([len(x) for x in parts], np.int64)


def packed(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)],
                                schema=schema)


def per_block(left: DataFrame, right: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to each block of documents together with the answers sent to it."""
    return left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(function, schema)
