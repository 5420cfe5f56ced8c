"""Merkle manifest of a dataset: one digest that pins every document, and proofs for each.

The documents of each language form a hash tree in which eight neighbours
share a parent; the roots of the languages form one more such tree on top. A
tree of any size is cut into aligned subtrees of 512 leaves. Each subtree is
one stored row, and the roots of a tier of subtrees are the leaves of the next
tier, so a task never holds more than one subtree.

The nodes of a subtree lie in van Emde Boas order: the upper half of its
levels first, then each tree of the lower half, all of them laid out in the
same way. A leaf's siblings and those of its parents are thus close together
at every scale. ``node_places`` computes where a node lies; building and
looking up siblings both go through it.

Digests are SHA-256. A parent is the digest of its children's digests as
lower-case hex text, end to end. A last group of fewer than eight, even of
one, is hashed as well; a single document is its own root. Rows are told apart
by language, id and digest; missing ids and repeated rows are leaves like any
other. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ordering import ORD, number_rows

FAN = 8
#: Steps from the leaves of a stored subtree to its root.
HEIGHT = 3
LEAVES = FAN ** HEIGHT
#: The tree whose leaves are the roots of all languages.
TOP = -1

_SUBTREE = "tree long, block long, n long, root binary, nodes binary, ids array<long>, found binary"
_ABOVE = "tree long, block long, above array<string>, subroot binary, root binary"
_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each as its UTF-8 length, a colon and its text, or ``-`` where it is null."""
    texts = [c.cast("string") for c in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts)), 256))


def _nodes(levels: int) -> int:
    return (FAN ** levels - 1) // (FAN - 1)


def _place(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index``, counted from the left, at ``depth`` of a tree of ``levels`` levels lie."""
    if levels == 1:
        return index
    upper = levels // 2
    if depth < upper:
        return _place(upper, depth, index)
    lower, width = levels - upper, FAN ** (depth - upper)
    return _nodes(upper) + index // width * _nodes(lower) + _place(lower, depth - upper, index % width)


@cache
def node_places(height: int) -> list[np.ndarray]:
    """For each depth from the root down, the places of all nodes at that depth."""
    return [_place(height + 1, depth, np.arange(FAN ** depth)) for depth in range(height + 1)]


def _height(leaves: int) -> int:
    """Levels of hashing in a subtree of a tree that has ``leaves`` leaves in this tier."""
    return next(h for h in range(HEIGHT + 1) if h == HEIGHT or FAN ** h >= leaves)


def build_subtree(leaves: list[bytes], height: int) -> tuple[bytes, bytes]:
    """The root of up to 512 digests, and all nodes in van Emde Boas order."""
    nodes, row = np.zeros((_nodes(height + 1), 32), np.uint8), leaves
    for places in reversed(node_places(height)):
        nodes[places[:len(row)]] = np.frombuffer(b"".join(row), np.uint8).reshape(-1, 32)
        root, row = row[0], [sha256(b"".join(row[k:k + FAN]).hex().encode()).digest() for k in range(0, len(row), FAN)]
    return root, nodes.tobytes()


def leaf_paths(nodes: bytes, height: int, leaves: int, above: list[str]) -> tuple[list[str], list[list[str]]]:
    """Each leaf, and what stands left and right of it and of its parents, level by level, followed by ``above``."""
    stored, row, paths = np.frombuffer(nodes, np.uint8).reshape(-1, 32), [], [above]
    for depth, places in enumerate(node_places(height)):
        text = stored[places[:-(-leaves // FAN ** (height - depth))]].tobytes().hex()
        row = [text[k:k + 64] for k in range(0, len(text), 64)]
        if depth:
            runs = ["".join(row[k:k + FAN]) for k in range(0, len(row), FAN)]
            paths = [[(run := runs[k // FAN])[:(at := k % FAN * 64)], run[at + 64:], *paths[k // FAN]] for k in range(len(row))]
    return row, paths


def fold(digest: str, path: list[str]) -> str:
    """The root that a leaf leads to with the siblings in ``path``."""
    for left, right in zip(path[::2], path[1::2]):
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def _subtrees(leaves: DataFrame) -> DataFrame:
    """Stored subtrees of (tree, pos, n, digest, doc_id, found); n counts the leaves of the tree."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        n, own = table.column("n")[0].as_py(), table.column("digest").to_pylist()
        root, nodes = build_subtree(own, _height(n))
        found = b"".join(x or y for x, y in zip(table.column("found").to_pylist(), own))
        return pa.Table.from_pylist([{"tree": table.column("tree")[0].as_py(), "block": table.column("block")[0].as_py(), "n": n, "root": root,
                                      "nodes": nodes, "ids": table.column("doc_id").to_pylist(), "found": found}], stored)

    stored = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("root", pa.binary()), ("nodes", pa.binary()),
                        ("ids", pa.list_(pa.int64())), ("found", pa.binary())])
    return leaves.withColumn("block", F.floor(F.col("pos") / LEAVES)).groupBy("tree", "block").applyInArrow(build, _SUBTREE)


def _tiers(leaves: DataFrame, most: int, folder: str) -> list[DataFrame]:
    """Write the subtrees of ``leaves``, then those of their roots, until each tree has one root."""
    spark, tiers = leaves.sparkSession, []
    while True:
        path = f"{folder}/tier={len(tiers)}"
        _subtrees(leaves).write.parquet(path)
        tiers.append(spark.read.schema(_SUBTREE).parquet(path))
        if most <= LEAVES:
            return tiers
        most = -(-most // LEAVES)
        leaves = tiers[-1].where(F.col("n") > LEAVES).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("n") / LEAVES).alias("n"), F.col("root").alias("digest"),
            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("found"))


def _below(tier: DataFrame, above: DataFrame) -> DataFrame:
    """For each leaf of a tier, which is the root of a subtree below, the siblings from there up to the top."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                first = x["block"] * LEAVES
                leaves, paths = leaf_paths(x["nodes"], _height(x["n"]), len(x["ids"]), x["above"])
                tops = [bytes.fromhex(leaf) if x["tree"] == TOP else x["subroot"] for leaf in leaves]
                yield pa.RecordBatch.from_arrays([pa.array([x["tree"]] * len(leaves)), pa.array(range(first, first + len(leaves)), pa.int64()),
                                                  pa.array(paths, pa.list_(pa.string())), pa.array(tops, pa.binary()),
                                                  pa.array([x["top"]] * len(leaves), pa.binary())], ["tree", "block", "above", "subroot", "root"])

    return tier.join(above.withColumnRenamed("root", "top"), ["tree", "block"]).select("tree", "block", "n", "nodes", "ids", "above", "subroot", "top") \
        .mapInArrow(run, _ABOVE)


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x in batch.to_pylist():
            leaves, paths = leaf_paths(x["nodes"], _height(x["n"]), len(x["ids"]), x["above"])
            found, top = x["found"].hex(), x["top"].hex()
            folded = [fold(found[64 * k:64 * k + 64], path) for k, path in enumerate(paths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x["ids"], pa.int64()), pa.array(leaves), pa.array([x["subroot"].hex()] * len(leaves)), pa.array([top] * len(leaves)),
                 pa.array([sha256("".join(path).encode()).hexdigest() for path in paths]), pa.array(folded), pa.array([y == top for y in folded])],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def audit_manifest(leaves: DataFrame, folder: str) -> DataFrame:
    """Write the manifest of ``leaves`` to the new folder ``folder``, and check every document against it.

    ``leaves`` has lang, doc_id, leaf (``leaf_digest`` of the document as
    recorded) and found (that of the document as it lies there now, null if
    it was not looked at). Returns, per document, its leaf, the roots of its
    language and of all, a digest of its proof (all siblings from the leaf
    up), the root that ``found`` leads to, and whether this is the right one.
    """
    spark = leaves.sparkSession
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("found")]
    numbered = number_rows(leaves.select("lang", F.col("doc_id").cast("long").alias("doc_id"), "leaf", "found"), order).frame
    # A language is known by the number of its first document.
    numbered.groupBy("lang").agg(F.min(ORD).alias("tree"), F.count("*").alias("n")).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    most, count = trees.agg(F.max("n"), F.count("*")).first()
    if not most:
        return spark.createDataFrame([], _PROOF)
    known = trees.withColumnRenamed("lang", "_lang")
    placed = numbered.join(known, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", (F.col(ORD) - F.col("tree")).alias("pos"), "n", F.col("leaf").alias("digest"), "doc_id", "found")
    tiers = _tiers(placed, most, f"{folder}/documents")

    roots = reduce(DataFrame.unionByName, (tier.where(F.col("n") <= LEAVES).select("tree", "root") for tier in tiers))
    ranked = number_rows(roots, [F.col("tree")]).frame
    tops = _tiers(ranked.select(F.lit(TOP).cast("long").alias("tree"), F.col(ORD).alias("pos"), F.lit(count).cast("long").alias("n"),
                                F.col("root").alias("digest"), F.col("tree").alias("doc_id"), F.lit(None).cast("binary").alias("found")), count, f"{folder}/languages")
    above = tops[-1].select("tree", "block", F.array().cast("array<string>").alias("above"), F.lit(None).cast("binary").alias("subroot"), "root")
    for tier in reversed(tops):
        above = _below(tier, above)
    by_tree = above.drop("tree").join(ranked.select(F.col("tree"), F.col(ORD).alias("block")), "block").withColumn("block", F.lit(0).cast("long")).checkpoint()

    above = None
    for tier in reversed(tiers):
        single = by_tree.join(tier.where(F.col("n") <= LEAVES).select("tree"), "tree", "left_semi").select("tree", "block", "above", "subroot", "root")
        above = single if above is None else above.unionByName(single)
        if tier is not tiers[0]:
            above = _below(tier, above).checkpoint()
    return tiers[0].join(above.withColumnRenamed("root", "top"), ["tree", "block"]) \
        .select("n", "nodes", "ids", "found", "above", "subroot", "top").mapInArrow(_proofs, _PROOF)
