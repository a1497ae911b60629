"""Tables that grow by numbered batches, and can be folded while others write and read.

``<table>/first=F/last=L/v=<version>/`` holds what the batches F to L come to. A writer adds a folder
for its batch; folding adds one for all batches so far. Nothing is replaced or deleted, and a folder
counts only once it is whole, so a reader always sees every batch up to some number once: before,
during and after a fold, and also if a batch was written twice. Folders inside a wider one are no
longer read by new queries; when to delete them is left to the operator of the storage.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodlens.sources.storage import _fs_and_path, write_version

PIECE = re.compile(r"first=(\d+)/last=(\d+)/(v=[^/]+)/_SUCCESS$")


def write_batches(df: DataFrame, table: str, first: int, last: int | None = None, partition_by: list[str] | None = None) -> None:
    """Add what batch ``first``, or all batches from it to ``last``, come to."""
    write_version(df, f"{table}/first={first}/last={first if last is None else last}", partition_by)


def current_pieces(spark: SparkSession, table: str, before: int | None = None) -> list[tuple[int, int, str]]:
    """``first, last, folder`` of the fewest whole folders that hold each batch from 0 on once, or each one below ``before``."""
    fs, path, _ = _fs_and_path(spark, f"{table}/first=*/last=*/v=*/_SUCCESS")
    found = [PIECE.search(status.getPath().toString()).groups() for status in fs.globStatus(path) or []]
    widest: dict[int, tuple[int, str]] = {}
    for first, last, version in (f for f in found if before is None or int(f[1]) < before):
        widest[int(first)] = max(widest.get(int(first), (-1, "")), (int(last), version))
    pieces, at = [], 0
    while at in widest:
        last, version = widest[at]
        pieces.append((at, last, f"{table}/first={at}/last={last}/{version}"))
        at = last + 1
    return pieces


def read_batches(spark: SparkSession, table: str, schema: str, pieces: list | None = None) -> DataFrame:
    """The rows of all batches so far; ``schema`` names their columns, those that part the folders too."""
    pieces = current_pieces(spark, table) if pieces is None else pieces
    empty = spark.createDataFrame([], schema)
    if not pieces:
        return empty
    rows = spark.read.schema(schema).option("basePath", table).parquet(*[folder for *_, folder in pieces])
    return rows.select(*empty.columns)


def fold_batches(spark: SparkSession, table: str, schema: str, combine: Callable[[DataFrame], DataFrame],
                 partition_by: list[str] | None = None, pieces: list | None = None) -> None:
    """Put all batches so far into one folder of the rows that ``combine`` makes of them.

    Reading the folded rows must come to the same as reading the batches. With one folder there is nothing to do.
    """
    pieces = current_pieces(spark, table) if pieces is None else pieces
    if len(pieces) > 1:
        rows = combine(read_batches(spark, table, schema, pieces))
        if partition_by:
            rows = rows.repartition(*partition_by)
        write_batches(rows, table, 0, pieces[-1][1], partition_by)
