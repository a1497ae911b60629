"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import fresh_work_path

# One word: a run of characters other than the ASCII blanks. bytes.split() cuts UTF-8 text the same way.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared checkpoint storage and read it back.

    The rows are then fixed, are computed once, and outlive lost executors.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text) -> F.Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(*cols) -> F.Column:
    """A hash of the columns, uniform on [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) * F.lit(2.0 ** -53)


def some_rows(df: DataFrame, rows: int, seed: int = 11) -> DataFrame:
    """All of ``df`` if it has at most ``rows`` rows, else about that many, chosen at random.

    Each task picks its own, so no more than the sample travels.
    """
    total = df.count()
    return df if total <= rows else df.sample(fraction=rows / total, seed=seed)


def return_memory() -> None:
    """Give the memory that this process has freed back to the system.

    A Python worker outlives its task. What its largest batch took would else stay with it, beside
    the memory of the executor and of other workers.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):  # glibc only
        libc.malloc_trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
