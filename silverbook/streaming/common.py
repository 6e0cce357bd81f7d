"""Shared pieces of the streaming jobs: table streams and idempotent per-batch output.

A ``foreachBatch`` function may run again for the same batch id after a
failure, so every per-batch write goes to its own folder
``<root>/batch_id=<n>`` and overwrites it: a replay rewrites the same rows
instead of adding them twice. Reading ``<root>`` gives every batch, with
``batch_id`` as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, one file or a folder of them; ``name`` may be a pattern of several.

    A stream takes a single file only through a pattern, so the plain name is turned into one.
    Below a pattern Spark finds partition columns only with a base path.
    """
    pattern = name if any(ch in name for ch in "*?[") else f"{name}[.]parquet"
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _has_files(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all batches written under ``root`` (only those before ``before`` if given)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not _has_files(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(root)
    return df if before is None else df.where(F.col("batch_id") < F.lit(before))
