"""Reading inputs and cutting lineage for the jobs on text and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerlens.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result below the cluster's shared folder and read
    it back: later steps survive lost executors without computing it again."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
