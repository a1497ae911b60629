"""Keyed tables cut into ranges of their key, where a merge rewrites only the ranges that it changes.

A list of ranges names the folders of each range with the smallest key that may stand in it. A merge
writes new folders for the changed ranges and a new list, which keeps the folders of all others, so
earlier lists stay readable. A range that outgrows its size is parted. The list has a row for some
millions of keys, and is the only thing that a reader needs whole.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

RANGE_ROWS = 5_000_000
RANGES = "low string, folder string, rows long"


def range_of(key: str, lows: list[str]) -> F.Column:
    """The number of the range that holds each key; null keys stand in the first one."""
    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: max(bisect_right(lows, k or "") - 1, 0)).astype("int32")

    return number(F.col(key).cast("string"))


def read_ranges(spark: SparkSession, ranges: list[Row], schema, keys: list[str] | None = None) -> DataFrame:
    """The rows of a table, or only those of the ranges in which ``keys`` would stand."""
    if keys is not None:
        lows = sorted({r["low"] for r in ranges})
        wanted = {lows[max(bisect_right(lows, k) - 1, 0)] for k in keys} if lows else set()
        ranges = [r for r in ranges if r["low"] in wanted]
    if not ranges:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[r["folder"] for r in ranges])


def touched_ranges(changes: DataFrame, key: str, ranges: list[Row]) -> list[Row]:
    """The ranges of a table in which rows of ``changes`` stand."""
    lows = sorted({r["low"] for r in ranges})
    if not lows:
        return []
    found = {lows[r["n"]] for r in changes.select(range_of(key, lows).alias("n")).distinct().collect()}
    return [r for r in ranges if r["low"] in found]


def merge_ranges(changes: DataFrame, key: str, ranges: list[Row], folder: str, combine: Callable[[DataFrame], DataFrame],
                 range_rows: int = RANGE_ROWS) -> DataFrame:
    """Merge ``changes`` into the table of ``ranges`` and return its new list of ranges.

    ``combine`` makes one row per key of the stored and the changed rows together. New files go below
    ``folder``, which must not exist yet. Within a file rows are sorted by key.
    """
    spark, schema = changes.sparkSession, changes.schema
    touched = touched_ranges(changes, key, ranges)
    changed = {r["low"] for r in touched}
    kept = [r for r in ranges if r["low"] not in changed]
    lows = sorted({r["low"] for r in ranges}) or [""]
    merged = combine(read_ranges(spark, touched, schema).unionByName(changes)).withColumn("_range", range_of(key, lows))
    laid_out = merged.repartitionByRange("_range", key).withColumn("_part", F.spark_partition_id())
    laid_out.sortWithinPartitions("_range", "_part", key).write.partitionBy("_range", "_part").parquet(folder)

    # The parts of a range follow one another by key. They stay one range up to its size, and are shared out beyond it.
    parts = spark.read.schema(f"{key} string, _range int, _part int").parquet(folder).groupBy("_range", "_part").agg(
        F.count("*").alias("rows"), F.coalesce(F.min(key), F.lit("")).alias("least"))
    earlier = Window.partitionBy("_range").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("piece", F.floor(F.coalesce(F.sum("rows").over(earlier), F.lit(0)) / range_rows))
    least = F.min("least").over(Window.partitionBy("_range", "piece"))
    low = F.when(F.col("piece") == 0, F.get(F.array(*map(F.lit, lows)), F.col("_range"))).otherwise(least)
    place = F.concat(F.lit(f"{folder}/_range="), "_range", F.lit("/_part="), "_part")
    return parts.select(low.alias("low"), place.alias("folder"), "rows").unionByName(spark.createDataFrame(kept, RANGES))
