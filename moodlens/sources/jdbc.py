"""Relational sinks and sources over JDBC, with write batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None,
                   batch_size: int = 50000) -> None:
    """Truncate and reload a relational table in write batches (the table is kept)."""
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Append rows to a relational table in write batches."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A relational table as a DataFrame; filters and column selections are pushed to it."""
    return spark.read.jdbc(url, table, properties=properties or {})
