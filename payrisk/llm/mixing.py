"""Mixing the sources of a collection to target weights.

Every source gets a target in words. Its documents are dealt to 256 blocks by
a hash, which makes the order of blocks a random permutation, and the target
becomes a quota of block draws; a second draw of a block repeats its
documents. A document that is larger than what is left of the target is set
aside, and drawing goes on with the others. The quotas of all sources are then split among output shards by a
tree: each node deals half of its draws, picked at random without replacement,
to either child, so that every shard gets a multivariate hypergeometric share
of each source and no draw is lost or repeated. Within a shard, documents are
put in random order.

Everything that decides about a document is a few numbers per source, so texts
are neither shuffled nor sorted to choose them. All random choices are hashes:
a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import ensure_checkpoint_dir

BLOCKS = 256
#: A block that is drawn in part is cut into so many pieces by further bits of the hash.
PIECES = 4096
#: Share of the target that may be left open although documents would fit.
OPEN = 1e-4
#: Sources up to which the table with one row for each is broadcast.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """(source, source_size, target) from rows with source and size.

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``share`` times the sum of sizes. No target exceeds ``most`` times
    its source's size; what is over is shared again by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(every) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    # Sources reach their limit in the order of limit per weight. Taking the first k as full leaves the others a
    # level per unit of weight, which is highest for the right k.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))
    level = F.max("level").over(whole)
    return rows.withColumn("level", left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))) \
        .select("source", "source_size", F.least(F.col("source_size") * float(most), level * F.col("weight")).alias("target"))


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(F.lit("mix"), F.col("doc_id"), F.octet_length("text"))


def _place(key: Column, size: Column, copy: Column, plan: Column) -> Column:
    """Where a document's first (0) or second copy (1) stands in the order of drawing.

    All first copies come before the second ones. Among either, those without
    which the others can't fill the target come first.
    """
    place = F.pmod(key, F.lit(BLOCKS)) * PIECES + F.pmod(F.shiftright(key, 20), F.lit(PIECES))
    needed = size > (copy + 1) * plan["source_size"] - plan["target"]
    return place + (2 * copy + F.when(needed, 0).otherwise(1)) * (BLOCKS * PIECES)


def _drawn(key: Column, size: Column, copy: Column, plan: Column) -> Column:
    place = _place(key, size, copy, plan)
    return F.exists(plan["runs"], lambda run: (size <= run["largest"]) & (place < run["upto"])) | F.array_contains(plan["single"], key.bitwiseXOR(copy))


def _copies(key: Column, size: Column, plan: Column) -> Column:
    """How often a document is taken, from its source's plan."""
    return F.when(size == 0, 1).otherwise(sum(_drawn(key, size, F.lit(copy).cast("bigint"), plan).cast("int") for copy in (0, 1)))


def _split(tickets: Column, levels: int, node: Column) -> Column:
    """Deal an array of draws to 2**levels leaves: shuffle, halve, and go on with both halves."""
    if levels == 0:
        return F.transform(tickets, lambda t: F.struct(t["source"].alias("source"), t["draw"].alias("draw"), node.alias("shard")))
    mixed = F.array_sort(F.transform(tickets, lambda t: F.struct(F.xxhash64(node, F.lit(levels), t["source"], t["draw"]).alias("by"),
                                                                t["source"].alias("source"), t["draw"].alias("draw"))))
    half = F.floor((F.size(mixed) + 1) / 2).cast("int")
    return F.struct(F.slice(mixed, F.lit(1), half).alias("left"), F.slice(mixed, half + 1, F.size(mixed)).alias("right"))


def _shards(plan: DataFrame, shards: int) -> DataFrame:
    """(source, leaves): the output shard of each of the source's draws.

    One row holds the draws of a node, at most 512 for each source.
    """
    draws = F.transform(F.sequence(F.lit(0), F.col("draws")), lambda d: F.struct(F.col("source").alias("source"), d.cast("int").alias("draw")))
    nodes = plan.select(draws.alias("t")).agg(F.flatten(F.collect_list("t")).alias("tickets")).select(F.lit(0).alias("node"), "tickets")
    for level in range(int(log2(shards)), 0, -1):
        halves = nodes.select("node", _split(F.col("tickets"), level, F.col("node")).alias("h"))
        nodes = halves.select(F.explode(F.array(F.struct((2 * F.col("node")).alias("node"), F.col("h.left").alias("tickets")),
                                                F.struct((2 * F.col("node") + 1).alias("node"), F.col("h.right").alias("tickets")))).alias("n")).select("n.*")
    leaf = nodes.select("node", F.explode("tickets").alias("t"))
    return leaf.groupBy("t.source").agg(F.map_from_entries(F.collect_list(F.struct("t.draw", "node"))).alias("leaves"))


def mix_plan(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, shards: int = 16) -> DataFrame:
    """One row per source: its size, target and how its documents are drawn.

    Blocks are drawn while they fit the target, then pieces of the next block,
    then the largest single document that fits. This is repeated with the
    documents that fit what is left, until none does or the gap is under
    ``OPEN`` of the target. A document is drawn again only after all others that
    fit. Only a source of a few long documents can stay far below its target.
    """
    if shards & (shards - 1) or shards < 1:
        raise ValueError("shards must be a power of two")
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("source", _key(docs).alias("key"), word_count(F.col("text")).alias("size")).checkpoint()
    plan = source_targets(sizes, weights, share).checkpoint()

    def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return rows.join(_small(plan.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def extended(plan: DataFrame, found: DataFrame) -> DataFrame:
        return plan.join(_small(found.checkpoint().withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    def fitting(parts: DataFrame, held: str) -> DataFrame:
        """Per source, the first part that no longer fits the gap, and what is held before it."""
        upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        fits = F.col("total") <= F.col("gap")
        return parts.withColumn("total", F.sum("size").over(upto) + F.col(held)).groupBy("source") \
            .agg(F.min(F.when(~fits, F.col("part"))).alias("stop"), F.coalesce(F.max(F.when(fits, F.col("total"))), F.max(held)).alias("held"))

    end = 4 * BLOCKS * PIECES
    plan = plan.withColumn("gap", F.col("target")).withColumn("runs", F.array().cast("array<struct<largest:double,upto:bigint>>")) \
        .withColumn("single", F.array().cast("array<bigint>"))
    state = F.struct("source_size", "target", "runs", "single").alias("plan")
    copy = F.explode(F.array(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))).alias("copy")
    going = True
    while going:
        def free(*more: str) -> DataFrame:
            rows = with_plan(sizes, plan.select("source", "gap", state, *more)).where((F.col("size") > 0) & (F.col("size") <= F.col("gap")))
            one = [F.col(c) for c in ("key", "size", "copy", "plan")]
            return rows.select("*", copy).where(~_drawn(*one)).withColumn("place", _place(*one))

        block = F.floor(F.col("place") / PIECES)
        blocks = free().groupBy("source", "gap", block.alias("part")).agg(F.sum("size").alias("size")).withColumn("none", F.lit(0))
        plan = extended(plan, fitting(blocks, "none")).checkpoint()
        pieces = free("stop", "held").where(block == F.col("stop")).groupBy("source", "gap", "held", F.col("place").alias("part")).agg(F.sum("size").alias("size"))
        plan = extended(plan, fitting(pieces, "held").select("source", F.col("stop").alias("piece"), F.col("held").alias("more")))
        run = F.struct(F.col("gap").alias("largest"), F.coalesce("piece", F.lit(end)).cast("bigint").alias("upto"))
        plan = plan.withColumn("runs", F.when(F.col("held").isNull(), F.col("runs")).otherwise(F.array_append("runs", run))) \
            .withColumn("gap", F.col("gap") - F.coalesce("more", "held", F.lit(0))).drop("stop", "held", "piece", "more").checkpoint()
        best = free().groupBy("source").agg(F.max(F.struct((-F.col("copy")).alias("fresh"), "size", F.col("key").bitwiseXOR(F.col("copy")).alias("key"))).alias("best"))
        plan = extended(plan, best).withColumn("gap", F.col("gap") - F.coalesce("best.size", F.lit(0))) \
            .withColumn("single", F.when(F.col("best").isNull(), F.col("single")).otherwise(F.array_append("single", F.col("best.key")))).checkpoint()
        going = not plan.where(F.col("best").isNotNull() & (F.col("gap") > OPEN * F.col("target"))).isEmpty()
        plan = plan.drop("best")
    reached = F.coalesce(F.array_max(F.transform("runs", lambda run: run["upto"])), F.lit(0))
    second, within = F.floor(reached / (end // 2)), F.pmod(reached, F.lit(end // 2)) - end // 4
    plan = plan.withColumn("draws", (second * BLOCKS + F.floor(F.greatest(within, F.lit(0)) / PIECES)).cast("int"))
    return with_plan(plan, _shards(plan, shards)).withColumn("shards", F.lit(shards)).checkpoint()


def _small(rows: DataFrame) -> DataFrame:
    """Broadcast a table with one row per source, unless there are very many sources."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_SOURCES else rows


def taken_words(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every document; taken counts repeated copies."""
    rows = docs.select("doc_id", "source", _key(docs).alias("key"), word_count(F.col("text")).alias("size"))
    named = plan.select(F.col("source").alias("_source"), "source_size", "target", F.struct("source_size", "target", "runs", "single").alias("plan"))
    return rows.join(_small(named), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies(F.col("key"), F.col("size"), F.col("plan"))).alias("taken"))


def draw_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed collection: the columns of ``docs``, one row for each time a document is taken.

    Rows are grouped by output shard and in random order within it. Documents
    without words count for no target and are kept once.
    """
    names = docs.columns
    state = F.struct("source_size", "target", "runs", "single", "leaves", "shards")
    rows = docs.select(F.struct(*names).alias("row"), "source", _key(docs).alias("key"), word_count(F.col("text")).alias("size")) \
        .join(_small(plan.select(F.col("source").alias("_source"), state.alias("plan"))), F.col("source").eqNullSafe(F.col("_source")))
    copies = _copies(F.col("key"), F.col("size"), F.col("plan"))
    taken = rows.withColumn("copies", copies).where("copies > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    draw = (F.pmod("key", F.lit(BLOCKS)) + F.col("copy") * BLOCKS).cast("int")
    shard = F.coalesce(F.try_element_at("plan.leaves", draw), F.pmod(F.xxhash64("key", "copy"), F.col("plan.shards")).cast("int"))
    return taken.select("row", shard.alias("shard"), F.xxhash64(F.lit("order"), "key", "copy").alias("by")) \
        .repartition("shard", F.pmod("by", F.lit(16))).sortWithinPartitions("shard", "by").select("row.*")
