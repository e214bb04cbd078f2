"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnpulse.config import new_run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows no longer depends on earlier executors, and values that
    differ between runs of a task (such as ranks by arrival) are settled.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
