"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from procura.session import checkpoint_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back, so that nothing before it runs again.

    The files stay until the shared folder is cleared, because the result
    reads them whenever it is used.
    """
    spark, path = df.sparkSession, shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
