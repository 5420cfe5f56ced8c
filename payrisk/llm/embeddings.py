"""Links between vectors of nearly the same direction, found through spherical-cap filters.

A filter belongs to a direction, and a vector falls into all filters whose
direction it exceeds: its product with the direction is over a bound, set a
little below the vector's best product, so that each falls into some. Vectors
at a small angle share a filter almost always, others rarely. Directions are built from parts: the vector is rotated at
random and cut into four parts, each with sixteen random directions, and every
choice of one per part is a filter. So a vector can be decoded to the filters
it exceeds without trying all 65,536. Only vectors that share a filter are
compared, by their exact cosine.

Equal vectors are compared as one. A filter with very many vectors is cut
into chunks, and each pair of chunks is compared in a task of its own. Tasks
return numbers of links and one link to the smallest vector of each local
group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.components import component_roots
from payrisk.session import ensure_checkpoint_dir

PARTS, DIRECTIONS = 4, 16
#: How far below a vector's best product its bound lies, in standard deviations of a product. It gives
#: about 18 filters per vector of 64 numbers, and pairs at a cosine of 0.98 or more share one.
MARGIN = 0.3
#: Vectors of one filter that one task compares with each other, or with as many others.
CHUNK = 1000


def _directions(dims: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """A rotation, the coordinates of each part, and each part's directions; the same on every call."""
    rng = np.random.default_rng(dims)
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    parts = np.array_split(np.arange(dims), min(PARTS, dims))
    codes = [rng.standard_normal((DIRECTIONS, len(part))) for part in parts]
    return rotation, parts, [c / np.linalg.norm(c, axis=1, keepdims=True) for c in codes]


def _filters(unit: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter whose direction a unit vector exceeds."""
    rotation, parts, codes = _directions(unit.shape[1])
    turned = unit @ rotation
    sums = np.zeros((len(unit), 1))
    halves = []
    for k, (part, code) in enumerate(zip(parts, codes)):
        sums = (sums[:, :, None] + (turned[:, part] @ code.T)[:, None, :]).reshape(len(unit), -1)
        if k + 1 in (len(parts) // 2, len(parts)):
            halves.append(sums)
            sums = np.zeros((len(unit), 1))
    first, second = halves if len(halves) == 2 else (np.zeros((len(unit), 1)), halves[0])
    most = second.max(1)
    least = first.max(1) + most - margin * np.sqrt(len(parts) / unit.shape[1])
    row, left = np.nonzero(first + most[:, None] >= least[:, None])
    at, right = np.nonzero(first[row, left][:, None] + second[row] >= least[row][:, None])
    return row[at], left[at] * second.shape[1] + right


def _decode(vectors: DataFrame, margin: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            for begin in range(0, len(lists), 256):
                rows = np.array(lists.slice(begin, 256).value_lengths().to_pylist())
                for dims in np.unique(rows).tolist():
                    pick = begin + np.flatnonzero(rows == dims)
                    part = batch.take(pa.array(pick))
                    raw = np.stack(part.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
                    raw /= np.abs(raw).max(1, keepdims=True)
                    unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                    row, found = _filters(unit, margin)
                    cuts = np.searchsorted(row, np.arange(len(unit) + 1))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), part.column("label"), part.column("copies"), pa.array([x.tobytes() for x in unit], pa.binary()),
                         pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found, pa.int64()))],
                        ["id", "label", "copies", "unit", "filters"])

    return vectors.mapInArrow(run, "id long, label string, copies long, unit binary, filters array<long>")


def _compare(least: float) -> callable:
    """For the rows of one or more chunk pairs: links per vector, and a link to the root of each local group."""
    def bucket(rows: dict[str, np.ndarray], filters: list, at: np.ndarray, own: int, same: bool) -> tuple | None:
        unit = np.stack([np.frombuffer(x) for x in rows["unit"][at]])
        near = unit @ unit.T >= least
        np.fill_diagonal(near, False)
        if not same:
            side = rows["chunk"][at]
            near &= side[:, None] != side
        if not near.any():
            return None
        # A pair that shares several filters counts in the first of them only.
        lists = [filters[k] for k in at]
        earlier = np.unique(np.concatenate([x[x < own] for x in lists]))
        if len(earlier):
            held = np.zeros((len(at), len(earlier)), np.float32)
            for k, x in enumerate(lists):
                held[k, np.searchsorted(earlier, x[x < own])] = 1
            near &= held @ held.T == 0
        links = near @ rows["copies"][at].astype(np.float64)
        ids = rows["id"][at]
        root = ids.copy()
        while True:
            low = np.minimum(root, np.where(near, root, 2**63 - 1).min(1))
            if (low == root).all():
                break
            root = low
        hit = links > 0
        return ids[hit], links[hit].astype(np.int64), root[hit]

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = {c: table.column(c).to_numpy() for c in ("id", "copies", "unit", "chunk", "filter", "pair")}
        filters = table.column("filters").to_numpy()
        kind = table.column("label").dictionary_encode().combine_chunks()
        size = np.array([len(x) for x in rows["unit"]])
        order = np.lexsort((rows["pair"], rows["filter"], size, kind.indices.to_numpy()))
        key = np.stack([kind.indices.to_numpy(), size, rows["filter"], rows["pair"]])[:, order]
        cuts = np.r_[0, 1 + np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)), len(order)]
        out = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                pair = int(key[3, a])
                found = bucket(rows, filters, order[a:b], int(key[2, a]), pair >> 32 == pair & 0xFFFFFFFF)
                if found:
                    out.append(found)
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "root"), columns)))

    return run


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, margin: float = MARGIN) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors with the same label and a cosine of at least ``least_cosine`` are
    linked. n_links counts the other vectors linked directly, component_id is
    the smallest vec_id that links reach, and kept marks that vector. Vectors
    that are null, empty or zero, hold null or non-finite numbers or have no
    label link with nothing, nor do vectors of different lengths.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.when(usable, F.col("embedding")).alias("embedding"))
    equal = rows.where("embedding is not null").groupBy("label", "embedding") \
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    decoded = _decode(equal, margin).select("*", F.explode("filters").alias("filter")).checkpoint()
    sizes = decoded.groupBy("label", "filter").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    cut = decoded.join(sizes, ["label", "filter"]).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("long"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.shiftleft(F.least(k, "chunk").cast("long"), 32)
                        .bitwiseOR(F.greatest(k, "chunk").cast("long")))
    tasks = max(64, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    found = cut.select("*", F.explode(pairs).alias("pair")) \
        .withColumn("task", F.pmod(F.xxhash64("label", "filter", "pair"), F.lit(tasks))) \
        .groupBy("task").applyInArrow(_compare(least_cosine), "id long, links long, root long").checkpoint()
    roots = component_roots(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = equal.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .join(roots, F.col("id") == F.col("node"), "left") \
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept"))
