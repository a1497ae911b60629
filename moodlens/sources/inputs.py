"""Readers for the raw input tables.

Raw crawler output arrives as Parquet tables of ``(record_id, ..., value binary)`` where
``value`` holds one tab-separated record; plain text dumps and Hadoop SequenceFiles of the
same records are read into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<data_dir>/<name>.parquet`` (one file, or a
    folder of part files at any depth)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files (recursively) into raw records ``(record_id, value binary)``.

    ``record_id`` is unique and grows with the files' paths and, inside a file, with the lines, so
    stores that keep the latest record take it from the last file, whatever the files' sizes.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    ordered = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                           F.monotonically_increasing_id().alias("line")).orderBy("file", "block", "line")
    return ordered.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("value").cast("binary").alias("value"),  # as they are in the file, also if they are no UTF-8
    )


def read_sequence_lines(spark: SparkSession, path: str, keep_key: bool = False) -> DataFrame:
    """Scan Hadoop SequenceFiles of ``(LongWritable, BytesWritable)`` records, in folders at any depth.

    Each value is one raw record. The SequenceFile reader is only exposed on the RDD API,
    so the pairs are turned into a DataFrame straight away.
    """
    pairs = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf={"mapreduce.input.fileinputformat.input.dir.recursive": "true"},
    )
    df = spark.createDataFrame(pairs, "key long, value binary", verifySchema=False)
    df = df.select(
        F.col("key").cast("bigint").alias("record_id" if not keep_key else "key"),
        F.col("value").cast("binary").alias("value"),
    )
    if keep_key:
        df = df.withColumn("record_id", F.monotonically_increasing_id())
    return df
