"""Delete repeated runs of lines, all but their first copy.

The corpus is one long sequence of line ids. Prefix doubling sorts its suffixes into the intervals
of a suffix array: those that share their first line, the first 2 lines, 4, 8 and so on. Two such
intervals that overlap give the suffixes that share any number of lines, so each window of lines
finds its other copies. The windows of a maximal repeated run cover all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import stored

MIN_WORDS = 50

LINES = ("doc_id long, text_key long, a long, b long, ahead int, ahead_first int, ahead_last int, "
         "back int, back_first int, back_last int")


def windows(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines in the shortest window of ``least`` words that starts at each line, and that ends there; 0 if none."""
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + least, side="left")
    start = np.searchsorted(total, total[1:] - least, side="right") - 1
    return np.where(end < len(total), end - at, 0), np.where(start >= 0, at + 1 - start, 0)


def _lines(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(10)]
        for doc, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
            lines = [x.encode() for x in (text.as_py() or "").split("\n")]
            counts = np.array([len(x.split()) for x in lines])
            number = np.flatnonzero(counts)
            if not len(number):
                continue
            ahead, back = windows(counts[number], least)
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(lines[i]) for i in number), np.int64).reshape(-1, 2)
            at = np.arange(len(number))
            last, first = number[at + np.maximum(ahead, 1) - 1], number[at - np.maximum(back, 1) + 1]
            for column, values in zip(columns, (
                    [doc] * len(number), [key] * len(number), digests[:, 0], digests[:, 1], ahead, number, last,
                    back, first, number)):
                column.extend(values)
        kinds = [pa.int64()] * 4 + [pa.int32()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         [x.split()[0] for x in LINES.split(", ")])


def _repeated(sequences: DataFrame, keys: list[str]) -> DataFrame:
    """``(pos, rank)`` of the positions whose ``keys`` occur again; rank names all equal ones."""
    ranks = sequences.groupBy(*keys).agg(F.min("pos").alias("rank"), F.count("*").alias("n")).where("n > 1")
    return sequences.join(ranks, keys).select("pos", "rank")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_key, runs`` of each document with lines to delete.

    ``runs`` are overlapping ranges of line numbers, from 0 and with both ends, that stand earlier
    too, in the same text or under a smaller doc_id. A repeated run needs ``min_words`` words.
    Lines without a word neither break a run nor count.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    made = texts.mapInArrow(lambda batches: _lines(min_words, batches), LINES)
    # Ids follow the order of lines in a task, so the next line of a text has the next id.
    lines = stored(made.withColumn("pos", F.monotonically_increasing_id()), "lines")
    longest = lines.agg(F.max("ahead")).first()[0] or 0
    ahead = lines.where("ahead > 0").select("doc_id", "text_key", "pos", F.col("ahead").alias("n"),
                                            F.col("ahead_first").alias("first"), F.col("ahead_last").alias("last"))
    back = lines.where("back > 1").select("doc_id", "text_key", (F.col("pos") - F.col("back") + 1).alias("pos"),
                                          F.col("back").alias("n"), F.col("back_first").alias("first"),
                                          F.col("back_last").alias("last"))
    spans = ahead.union(back)

    later, step = None, 1
    ranks = stored(_repeated(lines.select("pos", "a", "b"), ["a", "b"]), "ranks")
    while step <= longest:
        fits = spans.where((F.col("n") >= step) & (F.col("n") < 2 * step))
        head = fits.join(ranks.withColumnRenamed("rank", "head"), "pos")
        tail = ranks.select((F.col("pos") + step).alias("end"), F.col("rank").alias("tail"))
        same = head.withColumn("end", F.col("pos") + F.col("n")).join(tail, "end")
        place = F.struct("doc_id", "text_key", "first")
        origin = same.groupBy("head", "tail", "n").agg(F.min(place).alias("origin"))
        # Stored round by round, as one plan over all rounds would fill the driver's memory.
        copies = stored(same.join(origin, ["head", "tail", "n"]).where(place > F.col("origin")).select(
            "doc_id", "text_key", "first", "last"), "copies")
        later = copies if later is None else later.union(copies)
        if 2 * step <= longest:
            follow = ranks.select((F.col("pos") - step).alias("pos"), F.col("rank").alias("next"))
            pairs = ranks.withColumnRenamed("rank", "this").join(follow, "pos")
            ranks = stored(_repeated(pairs, ["this", "next"]), "ranks")
        step *= 2
    if later is None:
        later = spans.select("doc_id", "text_key", "first", "last")
    return later.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated line runs, and the deleted line numbers in ``deleted``.

    Every document stays, with an empty text if all of it stood earlier. Null texts stay null.
    Rows that are equal in doc_id and text count as one document. A column named deleted is replaced.
    """
    runs = stored(repeated_runs(docs, min_words).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"),
                                                        "runs"), "runs")
    names = [c for c in docs.columns if c != "deleted"]
    # The runs grow with the corpus, so they meet the texts in a merge join, never a broadcast.
    joined = docs.select(*names, F.xxhash64("text").alias("_text_key")).join(
        runs.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")
    numbers = F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))))
    joined = joined.withColumn("deleted", F.coalesce(numbers, F.array().cast("array<int>")))
    lines = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.exists("runs", lambda r: i.between(r["first"], r["last"])))
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else c for c in names], "deleted")
