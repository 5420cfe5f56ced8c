"""The latest row of each key, kept readable while a stream changes it.

Each batch writes only the keys that it changed, to a folder of its own. Every
so often the changes are folded into a whole snapshot, so that readers never
have to go through more than a few batches. A folder counts once Spark has
marked it as complete, so a reader finds the state after one batch or the
next, but never half of one, and a batch that is run again replaces its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Batches between two whole snapshots.
FOLD_EVERY = 20


def batch_label(epoch_id: int) -> str:
    """Folder label of a stream epoch, zero-padded so labels sort as numbers."""
    return f"{epoch_id:010d}"


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Epochs with a complete output ``<folder>/batch_id=<label>``, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(x.getPath().getParent().getName().partition("=")[2]) for x in found or ())


def store_changes(changes: DataFrame, folder: str, epoch_id: int, key: str) -> None:
    """Write the rows that a batch changed, one per ``key``, and now and then the whole."""
    label = f"batch_id={batch_label(epoch_id)}"
    changes.write.mode("overwrite").parquet(f"{folder}/changes/{label}")
    if epoch_id % FOLD_EVERY == FOLD_EVERY - 1:
        latest_rows(changes.sparkSession, folder, key, changes.schema, folding=epoch_id).write.mode("overwrite").parquet(f"{folder}/whole/{label}")


def latest_rows(spark: SparkSession, folder: str, key: str, schema: StructType | str, folding: int | None = None) -> DataFrame:
    """The latest row of each ``key``; ``schema`` is that of the stored changes.

    The whole snapshot of a batch ``folding`` is left aside, since it is about to be written.
    """
    batches = complete_batches(spark, f"{folder}/changes")
    whole = [k for k in complete_batches(spark, f"{folder}/whole") if batches and k <= batches[-1] and k != folding][-1:]
    parts = [(k, f"{folder}/whole") for k in whole] + [(k, f"{folder}/changes") for k in batches if not whole or k > whole[0]]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, (spark.read.schema(schema).parquet(f"{path}/batch_id={batch_label(k)}").withColumn("_batch", F.lit(k)) for k, path in parts))
    columns = [c for c in rows.columns if c != "_batch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "_batch").alias("row")).select("row.*")
