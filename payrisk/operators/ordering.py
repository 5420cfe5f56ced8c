"""Global and per-group sequence positions without a single-task window.

A window with no ``partitionBy`` (rolling averages, tiles, percent ranks,
exact medians) and a window partitioned by a hot sender both put an unbounded
number of rows into one task. Instead, rows are range-partitioned on the full
sort key, which always ends in a unique id, so Spark's sampled range bounds
split even a single hot sender or a single repeated amount across many tasks.
Each task numbers its sorted rows; the row counts per partition, one small row
per partition, give each partition its starting offset.

The numbered table is checkpointed to the session's reliable checkpoint
folder, so the partition layout that the offsets describe is fixed on shared
storage and survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from payrisk.session import ensure_checkpoint_dir

ORD = "_ord"


@dataclass(frozen=True)
class Numbered:
    """``frame`` carries ``_ord``, the 0-based position in the total order; ``count`` is its row count."""

    frame: DataFrame
    count: int


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> Numbered:
    """Number the rows of ``df`` 0..n-1 in the total order ``order``.

    ``order`` must end with a unique column so that positions are
    deterministic. One range shuffle and one reliable checkpoint; the per-
    partition sizes (one row per partition) are the only data brought to the
    driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partitions(df, partitions)
    cols = df.columns
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(*cols, F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mono")).checkpoint(eager=True)
    sizes = sorted((r["_part"], r["_n"]) for r in
                   tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, base = [], 0
    for part, size in sizes:
        offsets.append((int(part), int(base)))
        base += int(size)
    if offsets:
        table = spark.createDataFrame(offsets, "_part int, _base long")
    else:
        table = spark.createDataFrame([], "_part int, _base long")
    # The offset table holds one row per partition, so broadcasting it is bounded.
    frame = tagged.join(F.broadcast(table), "_part").select(
        *cols,
        (F.col("_base") + F.col("_mono")
         - F.shiftleft(F.col("_part").cast("long"), 33)).alias(ORD))
    return Numbered(frame, base)


def with_previous(df: DataFrame, group: str | None, order: Sequence[Column], carry: Sequence[str], *, key: str, steps: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value of the row just
    before in ``order`` within the same ``group`` (NULL for a group's first row).
    With several ``steps``, ``prev<k>_<c>`` is the value ``k`` rows before.

    ``order`` ends with ``key``. Rows that are equal in ``key`` are copies, so
    they lie next to each other, and one of them stays; no shuffle is needed to
    remove them first. Rows are range-partitioned on group and order, which
    splits a busy group, and each task reads its sorted rows as a stream. What
    came before its first row is handed to it: a few rows per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    full = ([F.col(group).asc()] if group else []) + list(order)
    ranged = (df.repartitionByRange(_partitions(df, partitions), *full).sortWithinPartitions(*full)
              .withColumn("_part", F.spark_partition_id()).checkpoint())

    def distinct(batches: Iterator[pa.RecordBatch], earlier: dict[int, pa.Table]) -> Iterator[tuple[pa.Table, pa.Table]]:
        """The distinct rows of each batch, and these with up to ``steps`` rows before them."""
        held = None
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch])
            held = earlier.get(batch.column("_part")[0].as_py(), rows[:0]) if held is None else held
            keys = rows.column(key).to_numpy()
            new = np.r_[not len(held) or held.column(key)[-1].as_py() != keys[0], keys[1:] != keys[:-1]]
            rows = rows.filter(pa.array(new))
            whole = pa.concat_tables([held, rows])
            held = whole[max(0, len(whole) - steps):]
            yield rows, whole

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for _, whole in distinct(batches, {}):
            pass
        if whole is not None:
            yield from whole[max(0, len(whole) - steps):].combine_chunks().to_batches()

    last = ranged.mapInArrow(ends, ranged.schema).toArrow()
    # The rows before each partition, by its number; copies may lie on both sides of a border.
    parts, keys = last.column("_part").to_numpy(), last.column(key).to_numpy()
    new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    earlier = {int(part): last[:at].filter(pa.array(new[:at]))[-steps:] for part, at in zip(*np.unique(parts, return_index=True)) if at}

    names = {(k, c): f"prev{k if steps > 1 else ''}_{c}" for k in range(1, steps + 1) for c in carry}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, whole in distinct(batches, earlier):
            before = len(whole) - len(rows)

            def shifted(column: str, k: int) -> pa.Array:
                values = whole.column(column)
                missing = pa.nulls(min(len(rows), max(0, k - before)), values.type)
                return pa.chunked_array([missing, *values[max(0, before - k):max(0, len(whole) - k)].chunks], values.type).combine_chunks()
            for (k, c), name in names.items():
                value = shifted(c, k)
                if group:
                    value = pc.if_else(pc.equal(shifted(group, k), rows.column(group).combine_chunks()), value, pa.scalar(None, value.type))
                rows = rows.append_column(name, value)
            yield from rows.drop_columns("_part").combine_chunks().to_batches()

    schema = ranged.drop("_part").select("*", *(F.col(c).alias(name) for (_, c), name in names.items())).schema
    return ranged.mapInArrow(add, StructType([StructField(f.name, f.dataType) for f in schema]))


def running_sums(df: DataFrame, group: str, order: Sequence[str], values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Replace each column in ``values`` by its sum over the earlier rows of the row's ``group``, in ascending ``order``.

    ``group`` and ``values`` are whole numbers without nulls, and ``order`` leaves no ties. Rows are
    range-partitioned on group and order, so a busy group is spread over tasks;
    a task starts a group that began earlier with the sum of what came before,
    from a table of one row per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rest = [c for c in df.columns if c not in (group, *values)]
    ranged = (df.select(group, *values, *rest).repartitionByRange(_partitions(df, partitions), group, *order).sortWithinPartitions(group, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())

    def scan(batches: Iterator[pa.RecordBatch], open_: dict[int, tuple]) -> Iterator[tuple]:
        """Each batch with its groups, the sums before each row and those at the end of its last group."""
        last, total = None, np.zeros(len(values), np.int64)
        for batch in filter(len, batches):
            groups = batch.column(group).to_numpy()
            if last is None:
                last, total = open_.get(batch.column("_part")[0].as_py(), (None, total))
            own = np.array([batch.column(c).to_numpy() for c in values])
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            sums = np.cumsum(own, axis=1)
            before = sums - own
            offset = before[:, starts]
            if last == groups[0]:
                offset[:, 0] -= total
            before -= np.repeat(offset, np.diff(np.r_[starts, len(groups)]), axis=1)
            last, total = int(groups[-1]), before[:, -1] + own[:, -1]
            yield batch, groups, before, total

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch, groups, _, total in scan(batches, {}):
            first = int(groups[0]) if first is None else first
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": batch.column("_part")[0].as_py(), "first": first, "last": int(groups[-1]), "total": total.tolist()}])

    open_, last, total = {}, None, None
    for part, first, end, own in sorted(ranged.mapInArrow(edges, "part long, first long, last long, total array<long>").collect()):
        if first == last:
            open_[part] = (last, total)
        total = np.array(own) + (total if last == first == end else 0)
        last = end

    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, sums, _ in scan(batches, open_):
            yield pa.RecordBatch.from_arrays([batch.column(group), *map(pa.array, sums), *(batch.column(c) for c in rest)], [group, *values, *rest])

    return ranged.mapInArrow(before, ranged.drop("_part").schema)


def trailing_mean(df: DataFrame, order: Sequence[Column], value: str, key: str,
                  rows: int = 3, partitions: int | None = None) -> DataFrame:
    """``(key, value, rolling_avg)``: mean of ``value`` over each row and up to
    ``rows - 1`` rows before it in the global ``order``; rows equal in ``key`` count once.
    """
    seen = with_previous(df, None, order, [value, key], key=key, steps=rows - 1, partitions=partitions)
    before = range(1, rows)
    total = sum((F.coalesce(f"prev{k}_{value}", F.lit(0)) for k in before), F.coalesce(value, F.lit(0)))
    count = sum((F.col(f"prev{k}_{key}").isNotNull().cast("int") for k in before), F.lit(1))
    return seen.select(key, value, (total.cast("double") / count).alias("rolling_avg"))


@dataclass(frozen=True)
class Slice:
    """Rows around a target rank, numbered with their global position.

    ``frame`` holds every row whose value lies in ``[low, high]`` with ``_ord``
    its 0-based position in the full order; ``below`` rows precede the slice
    and ``count`` is the total row count. When the approximate bounds miss the
    targets, the slice is the whole input (``low`` and ``high`` are None).
    """

    frame: DataFrame
    below: int
    count: int
    low: object
    high: object


def rank_slice(df: DataFrame, value: str, order: Sequence[Column], targets, fraction: float,
               accuracy: int = 10_000, partitions: int | None = None) -> Slice:
    """Number only the rows near ``fraction`` of the way through ``order``.

    ``order`` sorts by ``value`` ascending first. One aggregation gives the
    row count and approximate quantiles a few rank errors either side of
    ``fraction``; a second counts the rows below and inside that value range.
    ``targets(n)`` names the positions needed; if they all fall inside the
    range, only the slice (a few hundredths of a percent of the rows at the
    default accuracy) is range-sorted and numbered, otherwise every row is.
    Exact either way.
    """
    margin = 4.0 / accuracy
    bounds = [max(0.0, fraction - margin), min(1.0, fraction + margin)]
    first = df.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(value, bounds, accuracy).alias("q")).collect()[0]
    n = int(first["n"])
    if n == 0:
        return Slice(number_rows(df, order, partitions).frame, 0, 0, None, None)
    low, high = first["q"][0], first["q"][1]
    inside = (F.col(value) >= F.lit(low)) & (F.col(value) <= F.lit(high))
    counts = df.agg(F.count(F.when(F.col(value) < F.lit(low), 1)).alias("below"),
                    F.count(F.when(inside, 1)).alias("inside")).collect()[0]
    below, within = int(counts["below"]), int(counts["inside"])
    wanted = [int(p) for p in targets(n)]
    if wanted and below <= min(wanted) and max(wanted) < below + within:
        numbered = number_rows(df.where(inside), order, partitions)
        frame = numbered.frame.withColumn(ORD, F.col(ORD) + F.lit(below))
        return Slice(frame, below, n, low, high)
    return Slice(number_rows(df, order, partitions).frame, 0, n, None, None)


def prefix_sums(df: DataFrame, order: Sequence[Column], weight: str, name: str = "_before",
                partitions: int | None = None) -> Numbered:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each
    row in the total ``order`` (keys unique). ``count`` is the total weight.

    Rows are range-partitioned and checkpointed as in :func:`number_rows`;
    each range partition then runs its own running sum (a window over one
    partition's rows, so bounded by the partition size), offset by the
    weight totals of earlier partitions (one small row per partition).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partitions(df, partitions)
    cols = df.columns
    tagged = (df.repartitionByRange(n, *order).select(*cols, F.spark_partition_id().alias("_part"))
              .checkpoint(eager=True))
    sizes = sorted((r["_part"], r["_w"]) for r in
                   tagged.groupBy("_part").agg(F.sum(weight).alias("_w")).collect())
    offsets, base = [], 0
    for part, total in sizes:
        offsets.append((int(part), int(base)))
        base += int(total or 0)
    table = spark.createDataFrame(offsets, "_part int, _base long")
    running = F.sum(weight).over(Window.partitionBy("_part").orderBy(*order)
                                 .rowsBetween(Window.unboundedPreceding, -1))
    # The offset table holds one row per partition, so broadcasting it is bounded.
    frame = (tagged.join(F.broadcast(table), "_part")
             .select(*cols, (F.col("_base") + F.coalesce(running, F.lit(0))).alias(name)))
    return Numbered(frame, base)
