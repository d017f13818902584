"""Intermediate tables in the cluster's shared folder, which outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlens.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under `spark.checkpoint.dir` and read it back, so that later steps start there."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
