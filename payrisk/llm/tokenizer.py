"""Byte-level BPE encoding and decoding that encodes each distinct word once.

Documents are cut into words with their leading space. Every block of
documents sends its distinct words to shards of the word space, where each
word that occurs anywhere is encoded a single time; the ids go back to the
blocks that hold the word and are put together in text order. Word positions
stay with the text instead of travelling with each word, since one row per
occurrence would shuffle several times the size of the text.

Null texts count as empty and give no ids. Ids are returned as little-endian
unsigned 32-bit integers in one binary value, which keeps long documents
compact.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from payrisk.llm.blocks import packed, per_block, text_blocks, unpacked

#: How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space. No piece of SPLIT_PATTERN reaches from a word into the white space after it, so
#: words cut here can be encoded on their own.
_SPACE = r"\t-\r \x85\xa0  -     　"
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_ASKED = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("lengths", pa.binary()), ("words", pa.binary())])
_ANSWERED = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("lengths", pa.binary()), ("ids", pa.binary())])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: list[bytes]) -> tuple[bytes, bytes]:
    """The lengths of byte strings, and the strings end to end, both compressed."""
    coder = zstandard.ZstdCompressor()
    return coder.compress(np.fromiter(map(len, values), np.uint32, len(values)).tobytes()), coder.compress(b"".join(values))


def _unpack(lengths: bytes, data: bytes) -> Iterator[bytes]:
    coder = zstandard.ZstdDecompressor()
    ends = np.cumsum(np.frombuffer(coder.decompress(lengths), np.uint32)).tolist()
    return map(coder.decompress(data).__getitem__, map(slice, [0, *ends], ends))


def _distinct_words(texts: list[str | None], shards: int) -> dict[int, list[bytes]]:
    """The words of a block in order, by the shard that encodes them."""
    found: set[str] = set()
    for text in texts:
        found.update(_WORDS.findall(text or ""))
    by_shard: dict[int, list[bytes]] = {}
    for word in sorted(map(str.encode, found)):
        by_shard.setdefault(xxh64_intdigest(word) & (shards - 1), []).append(word)
    return by_shard


class _Tokens:
    """The vocabulary's bytes end to end, which token ids are looked up in all at once."""

    def __init__(self, ranks: dict[bytes, int]):
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.data, self.sizes = np.frombuffer(b"".join(by_id), np.uint8), np.array([len(x) for x in by_id])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: bytes) -> bytes:
        own = np.frombuffer(ids, "<u4")
        sizes = self.sizes[own]
        begins = np.cumsum(sizes) - sizes
        return self.data[np.arange(sizes.sum()) + np.repeat(self.starts[own] - begins, sizes)].tobytes()


def encode(docs: DataFrame, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; ``ids`` holds 32-bit little-endian token ids.

    With ``decoded``, a column of that name holds the bytes that ``ids``
    stand for, looked up where a document's ids are put together.
    """
    texts, shards = text_blocks(docs)
    id_type = np.uint16 if max(ranks.values()) < 1 << 16 else np.uint32

    def ask(table: pa.Table) -> pa.Table:
        words = _distinct_words(unpacked(table).column("text").to_pylist(), shards)
        return packed([(shard, table.column("block")[0].as_py(), *_pack(own)) for shard, own in words.items()], _ASKED)

    def answer(table: pa.Table) -> pa.Table:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, bytes] = {}
        rows = []
        for shard, block, lengths, words in zip(*(c.to_pylist() for c in table.columns)):
            ids = []
            for word in _unpack(lengths, words):
                if word not in known:
                    known[word] = np.array(coder.encode_ordinary(word.decode()), id_type).tobytes()
                ids.append(known[word])
            rows.append((shard, block, *_pack(ids)))
        return packed(rows, _ANSWERED)

    def assemble(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = unpacked(table)
        texts = table.column("text").to_pylist()
        words, ids = _distinct_words(texts, shards), {}
        for shard, lengths, data in zip(*(answers.column(c).to_pylist() for c in ("shard", "lengths", "ids"))):
            ids.update(zip(map(bytes.decode, words.pop(shard)), _unpack(lengths, data)))
        out = [np.frombuffer(b"".join(map(ids.__getitem__, _WORDS.findall(text or ""))), id_type).astype("<u4").tobytes() for text in texts]
        columns = {"doc_id": table.column("doc_id"), "ids": pa.array(out, pa.binary())}
        if decoded:
            del texts, ids
            tokens = _Tokens(ranks)
            columns["decoded"] = pa.array(map(tokens.decode, out), pa.binary())
        return pa.table(columns)

    asked = texts.groupBy("block").applyInArrow(ask, "shard int, block int, lengths binary, words binary")
    answered = asked.groupBy("shard").applyInArrow(answer, "shard int, block int, lengths binary, ids binary")
    return per_block(texts, answered, assemble, "doc_id long, ids binary" + (", decoded binary" if decoded else ""))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its ``ids`` stand for.

    Null ids give null. The token table has one entry per rank, so its size is
    that of the vocabulary and does not depend on the data.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens(ranks)
        for batch in batches:
            out = [None if x is None else tokens.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(out, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
