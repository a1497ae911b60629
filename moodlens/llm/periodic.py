"""Find runs of words that repeat with a period, and cut them down to their first period.

A text is cut into overlapping tiles, longer ones for longer periods: one set of tiles for each octave
of periods. Z-functions of the words after and before a tile's middle give, for each period of the
octave, the stretch around the middle in which every word equals the one a period later. Tiles are
solved on their own, wherever they land; then the stretches of a document and period are stitched
together. Only tiles in which eight words come again soon can hold a part of a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodlens.llm.common import mix, stored

# A run has this many words at least, and this many periods.
RUN_WORDS, RUN_PERIODS = 24, 3
# Half of what the stretch of a run covers at least; the first octave holds all periods below twice this.
GRAM = 8
PRIME = np.uint64(0x9E3779B97F4A7C15)
TILES = "row long, octave int, middle int, low int, n int, words binary"
STRETCHES = "row long, period int, start int, stop int"


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words of the list have equal numbers."""
    return np.fromiter(map({}.setdefault, words, count()), np.int32, len(words))


def tile_middles(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The octaves of periods, each by its first one, and the middles of those tiles that can hold a part of a run.

    Middles lie two octave starts apart, so the stretch of every run covers one. Of the 16 words that it
    has there at least, the eight before or after the middle come again a period later.
    """
    n = len(codes)
    if n < RUN_WORDS:
        return
    grams = codes.astype(np.uint64)
    for step in (1, 2, 4):
        grams = mix(grams[:-step] * PRIME + grams[step:])
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    if not again.any():
        return
    ahead = np.full(n + GRAM, n)
    ahead[order[:-1][again] + GRAM] = np.diff(order)[again]  # words until those at this place less GRAM come again
    octave = GRAM
    while RUN_PERIODS * octave <= n:
        middles = np.arange(0, n - 1, 2 * octave)
        middles = middles[np.minimum(ahead[middles], ahead[middles + GRAM]) < 2 * octave]
        if len(middles):
            yield octave, middles
        octave *= 2


def z_function(words: list[int], size: int) -> list[int]:
    """For each place below ``size``, how many words from there on equal those at the start."""
    out, left, right = [0] * size, 0, 0
    for i in range(1, size):
        k = min(out[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < len(words) and words[i + k] == words[k]:
                k += 1
            left, right = i, i + k
        out[i] = k
    return out


def solve_tile(octave: int, middle: int, low: int, n: int, words: list[int]) -> Iterator[tuple[int, int, int]]:
    """``period, start, stop`` of the stretches around the middle in which words equal those a period later.

    ``words`` start at ``low`` in their text of ``n`` words. Only smallest periods count. Stretches that
    end inside the tile and are too short for a run are left out.
    """
    reach, at = 2 * octave, middle - low
    ahead = z_function(words[at:], min(reach, len(words) - at))
    multiple = [False] * len(ahead)
    for period, equal in enumerate(ahead):
        if equal >= period > 0 and not multiple[period]:
            for longer in range(2 * period, min(len(ahead), period + equal + 1), period):
                multiple[longer] = True
    periods = [p for p in range(1 if octave == GRAM else octave, len(ahead)) if ahead[p] and not multiple[p]]
    if not periods:
        return
    end = at + len(ahead)
    back = z_function(words[:at][::-1] + [-1] + words[:end][::-1], at + 1 + end) if at else []
    for period in periods:
        after, before = min(ahead[period], reach), back[end + 1 - period] if at else 0
        start, stop = middle - before, middle + after
        open_ended = after == reach or before == reach
        if open_ended or stop - start + period >= max(RUN_WORDS, RUN_PERIODS * period):
            yield period, start, stop


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(column.split() for column in TILES.split(", ")))
    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[k]) for n, k in zip(names, kinds)])
    for batch in batches:
        rows, held = [], 0
        for row, text in zip(batch["row"].to_pylist(), batch["text"]):
            codes = word_codes((text.as_py() or b"").split())
            for octave, middles in tile_middles(codes):
                for middle in middles.tolist():
                    low = max(0, middle - 2 * octave)
                    words = codes[low:middle + 4 * octave].tobytes()
                    rows.append((row, octave, middle, low, len(codes), words))
                    held += len(words)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(tile.row, *stretch) for tile in batch.itertuples()
                 for stretch in solve_tile(tile.octave, tile.middle, tile.low, tile.n, np.frombuffer(tile.words, np.int32).tolist())]
        yield pd.DataFrame(found, columns=["row", "period", "start", "stop"])


def find_runs(texts: DataFrame) -> DataFrame:
    """``row, start, length, period`` of every run in ``texts(row, text)``; words are numbered from 0.

    A run is a stretch of 24 words or more and of three periods or more, with that smallest period, which
    no word next to it continues.
    """
    tiles = texts.select("row", F.encode("text", "UTF-8").alias("text")).mapInArrow(_tiles, TILES)
    parts = tiles.repartition("row", "octave", "middle").mapInPandas(_solved, STRETCHES)
    by_start = Window.partitionBy("row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    parts = parts.withColumn("run", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    runs = parts.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    length = F.col("stop") - F.col("start") + F.col("period")
    return runs.select("row", F.col("start").cast("long").alias("start"), length.cast("long").alias("length"),
                       F.col("period").cast("long").alias("period")).where(
        (F.col("length") >= RUN_WORDS) & (F.col("length") >= RUN_PERIODS * F.col("period")))


@F.pandas_udf(StringType())
def _without_runs(texts: pd.Series) -> pd.Series:
    """The words of each text, or null if a tile of it can hold a part of a run."""
    split = [(t or "").encode().split() for t in texts]
    return pd.Series([None if next(tile_middles(word_codes(words)), None) else b" ".join(words).decode() for words in split], dtype=object)


@F.pandas_udf(StringType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, runs):
        words = (text or "").encode().split()
        keep = np.ones(len(words), bool)
        for run in found if found is not None else ():
            keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
        out.append(b" ".join(w for w, k in zip(words, keep) if k).decode())
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, those of ``find_runs`` by start and period, and ``collapsed``.

    That is the text's words, joined by one blank each, without those that stand in a run after its first
    period. Null, empty and blank texts have no runs and an empty ``collapsed``. Each row counts by itself,
    whether or not its doc_id or text comes again. Columns of the names given are replaced.
    """
    names = [c for c in docs.columns if c not in ("runs", "collapsed")]
    # Else Spark would look at each text once to filter and once more to select.
    looked = docs.select(*names, _without_runs.asNondeterministic()("text").alias("collapsed"))
    kind = "array<struct<start:long,length:long,period:long>>"
    plain = looked.where("collapsed is not null").select(*names, F.array().cast(kind).alias("runs"), "collapsed")
    # Few texts are left to look into, so only they travel to meet their runs.
    rest = stored(looked.where("collapsed is null").select(*names, F.monotonically_increasing_id().alias("_row")), "repetitive")
    runs = find_runs(rest.select(F.col("_row").alias("row"), "text")).groupBy(F.col("row").alias("_row")).agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    found = rest.join(runs.hint("merge"), "_row", "left").withColumn("runs", F.coalesce("runs", F.array().cast(kind)))
    return plain.unionByName(found.select(*names, "runs", _collapsed("text", "runs").alias("collapsed")))
