"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns (role and text) is a node; its members
are the conversations that start with it. Building it takes two steps:

1. Turns are dealt into blocks of four. Conversations with equal turns up to a
   block form a group there, known by a digest of those turns. If all of them
   also have the same turns in the block, one conversation stands for the group.
2. Only in blocks where the members of a group differ is every turn of every
   member compared.

A digest is the exclusive or of one hash per turn and position, so each turn's
prefix comes from a running aggregate, and no text is shuffled for it.

Sums over subtrees need no walk through the tree. A node belongs to its
smallest member, and the nodes of one conversation are the end of its path. So
each conversation sums what its own nodes hold, and a node adds up what its
members have at or below it.

Turns are ordered by number, missing ones first, equal ones by a hash of role
and text. A missing role or text counts as empty. Turns without a conversation
are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import ensure_checkpoint_dir

BLOCK = 4
NODE = ["depth", "x", "y"]
GROUP = ["block", "block_x", "block_y"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, 0 included.

    ``x`` and ``y`` are the digest of the turns so far, ``up_x`` and ``up_y``
    that without the last one, ``block_*`` and ``end_*`` those before and after
    the block; ``ends`` marks a conversation's last turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("chars"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_block = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (own.withColumn("depth", F.row_number().over(by_turn).cast("long"))
            .withColumns({"hash_x": F.xxhash64("depth", "digest"), "hash_y": F.xxhash64("digest", "depth"), "block": F.floor((F.col("depth") - 1) / BLOCK)})
            .withColumns({"x": F.bit_xor("hash_x").over(so_far), "y": F.bit_xor("hash_y").over(so_far),
                          "ends": F.lead("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull()})
            .withColumns({"up_x": F.col("x").bitwiseXOR(F.col("hash_x")), "up_y": F.col("y").bitwiseXOR(F.col("hash_y"))})
            .withColumns({"block_x": F.first("up_x").over(in_block), "block_y": F.first("up_y").over(in_block),
                          "end_x": F.last("x").over(in_block), "end_y": F.last("y").over(in_block)})
            .drop("turn", "digest", "hash_x", "hash_y"))
    ids = own.select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("ends")))
    zero = F.lit(0).cast("long")
    starts = ids.groupBy("conv_id").agg(F.min("ends").alias("ends")).withColumns(
        {c: zero for c in ("depth", "chars", "x", "y", "up_x", "up_y", "block_x", "block_y", "end_x", "end_y")} | {"block": zero - 1})
    return rows.unionByName(starts)


def _compared(paths: DataFrame) -> DataFrame:
    """The rows that tell nodes apart, with ``weight``, the conversations each stands for, and ``alike``.

    In a block that all members of a group share, these are the rows of the
    smallest member; elsewhere, those of all members.
    """
    groups = paths.where(F.col("depth") == F.greatest(F.col("block") * BLOCK + 1, F.lit(0))).groupBy(*GROUP).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("members"),
        ((F.min("end_x") == F.max("end_x")) & (F.min("end_y") == F.max("end_y"))).alias("alike")).checkpoint()
    return paths.join(groups, GROUP).where(~F.col("alike") | (F.col("conv_id") == F.col("first"))) \
        .withColumn("weight", F.when(F.col("alike"), F.col("members")).otherwise(1)).drop("first", "members").checkpoint()


def _end_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids of all conversations that end at a node, in ascending order.

    Sorting and formatting the ids is spread over tasks, however many end at
    one node; the texts that come of it are then hashed one after the other.
    """
    def runs(batch: pa.RecordBatch) -> tuple[np.ndarray, list[int]]:
        key = np.array([batch.column(c).to_numpy() for c in NODE])
        return key, [*np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)]).tolist(), batch.num_rows]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key, cuts = runs(batch)
            ids = batch.column("conv_id").to_pylist()
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, key[:, cuts[:-1]]), pa.array([ids[a] for a in cuts[:-1]]), pa.array(texts)], [*NODE, "conv_id", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])

    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*NODE, "conv_id"]
    texts = paths.where("ends").select(*order).repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(listed, "depth long, x long, y long, conv_id long, ids string")
    return texts.repartition(n, *NODE).sortWithinPartitions(*order).mapInArrow(hashed, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names conversations that may have no turn;
    these are members of the root only. A node is known by conv_id, its
    smallest member, and depth; parent_conv_id is null for the root. n_convs
    counts its members, n_children the nodes right below, n_leaves the
    childless nodes of its subtree. saved_tokens is what a cache of shared
    prefixes saves there: the characters of each node's last text times the
    members after the first. ends_sha256 is the digest of the ids, joined by
    commas, of the members that end at the node. Without conversations there
    is no root.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = _paths(turns, conversations).checkpoint()
    rows = _compared(paths)
    nodes = rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
                                    *(F.first(c).alias(c) for c in ("chars", "up_x", "up_y"))).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["depth", "up_x", "up_y"], "left").checkpoint()
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))

    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = linked.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns(
        {"own_saved": F.sum((F.col("n_convs") - 1) * F.col("chars")).over(below),
         "own_leaves": F.sum((F.col("n_children") == 0).cast("long")).over(below)}).checkpoint()
    per_conversation = owned.groupBy("conv_id").agg(F.max("own_saved").alias("all_saved"), F.max("own_leaves").alias("all_leaves"))

    def with_share(part: DataFrame) -> DataFrame:
        """What each row's conversation holds in its own nodes at or below the row's depth."""
        return part.join(owned.select("conv_id", "depth", "own_saved", "own_leaves"), ["conv_id", "depth"], "left") \
            .join(per_conversation, "conv_id", "left") \
            .withColumns({"saved": F.coalesce("own_saved", "all_saved", F.lit(0)), "leaves": F.coalesce("own_leaves", "all_leaves", F.lit(0))}) \
            .drop("own_saved", "own_leaves", "all_saved", "all_leaves")

    # Where one conversation stands for a group, the others own nodes only below the block, if any.
    opening = F.col("depth") == F.greatest(F.col("block") * BLOCK + 1, F.lit(0))
    others = with_share(paths.where(opening).select("conv_id", "depth", *GROUP).join(
        rows.where(F.col("alike") & opening & (F.col("weight") > 1)).select(*GROUP, F.col("conv_id").alias("first")), GROUP).where("conv_id <> first")) \
        .groupBy(*GROUP).agg(F.sum("saved").alias("other_saved"), F.sum("leaves").alias("other_leaves"))
    alike = with_share(rows.where("alike")).join(others, GROUP, "left").select(
        *NODE, (F.col("saved") + F.coalesce("other_saved", F.lit(0))).alias("saved"), (F.col("leaves") + F.coalesce("other_leaves", F.lit(0))).alias("leaves"))
    sums = alike.unionByName(with_share(rows.where("not alike")).select(*NODE, "saved", "leaves")) \
        .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    return owned.join(sums, NODE).join(_end_digests(paths), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
