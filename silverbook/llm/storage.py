"""Cutting lineage with a table in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from silverbook.session import scratch_folder


def written(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Every later use reads the files, so a lost executor costs a reread and
    not a recomputation. The folder is new for each call. With ``partition_by``,
    each value of that column is a folder of its own.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
