"""Words that stand near each other: their counts, and word vectors learned from them.

The vectors span the strongest common patterns of the table of pairs (its largest eigenvalues), found by
repeated multiplication. Words are dealt to blocks, and a block gets only the vectors of its own words'
neighbours, so no machine holds the whole table or all vectors. A round's work grows with the pairs.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.operators.lda import gather

# Tokens whose pairs are counted at once in a task: few enough for its memory, enough to meet most pairs repeatedly.
STEP_TOKENS = 1_000_000
# Pairs in a block at most, on average.
BLOCK_PAIRS = 5_000_000
ROUNDS = 10


def _count(lists: list[pa.Array], window: int) -> pa.RecordBatch:
    """How often each word occurs in the texts (``other`` is null), and each two words, in their order, within ``window`` places."""
    found = pa.concat_arrays([texts.flatten() for texts in lists]).dictionary_encode()
    sizes = np.concatenate([texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for texts in lists])
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = pc.array_sort_indices(found.dictionary).to_numpy()
    words, rank = found.dictionary.take(pa.array(order)), np.full(len(order) + 1, -1)
    rank[order] = np.arange(len(order))
    place = rank[found.indices.fill_null(len(order)).to_numpy(zero_copy_only=False)]
    pairs = []
    for step in range(1, window + 1):
        one, two = place[:-step], place[step:]
        near = (text[:-step] == text[step:]) & (one >= 0) & (two >= 0)
        one, two = one[near], two[near]
        pairs.append(np.minimum(one, two) * len(words) + np.maximum(one, two))
    codes, n = np.unique(np.concatenate(pairs), return_counts=True)
    first, second = np.divmod(codes, max(len(words), 1))
    uses = np.bincount(place[place >= 0], minlength=len(words))
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([words, words.take(pa.array(first))]),
        pa.concat_arrays([pa.nulls(len(words), words.type), words.take(pa.array(second))]),
        pa.array(np.concatenate([uses, n]), pa.int64())], ["word", "other", "n"])


def near_words(docs: DataFrame, tokens: str, window: int) -> DataFrame:
    """``word, other, n``: how often two words stand within ``window`` places, once for each order of the two,
    and each word's occurrences, with a null ``other``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def count(batches):
        lists, held = [], 0
        for batch in batches:
            texts = batch.column(0)
            lists.append(texts)
            held += len(texts.flatten())
            if held >= STEP_TOKENS:
                yield _count(lists, window)
                lists, held = [], 0
        if held:
            yield _count(lists, window)

    counts = docs.select(tokens).mapInArrow(count, "word string, other string, n long").groupBy("word", "other").agg(F.sum("n").alias("n"))
    one = F.struct("word", "other", F.when(F.col("word") == F.col("other"), 2 * F.col("n")).otherwise(F.col("n")).alias("n"))
    two = F.struct(F.col("other").alias("word"), F.col("word").alias("other"), "n")
    return counts.select(F.inline(F.when(F.col("word") < F.col("other"), F.array(one, two)).otherwise(F.array(one))))


def _block(parts: int):
    """A part's words, the words near them, each word's neighbours as places among those, their weights, and which words each part needs."""
    def build(rows):
        rows = sorted((row for _, row in rows), key=lambda row: row[0])
        near = np.unique(np.concatenate([columns for _, columns, _ in rows])) if rows else np.array([], np.int64)
        needed = [[] for _ in range(parts)]
        for place, (_, columns, _) in enumerate(rows):
            for part in np.unique(columns % parts):
                needed[part].append(place)
        return [(np.array([word for word, _, _ in rows], np.int64), [np.searchsorted(near, columns) for _, columns, _ in rows],
                 [weights for _, _, weights in rows], needed)]
    return build


def _start(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Random numbers for each word, the same wherever it is."""
    return np.array([np.random.default_rng((seed, int(word))).standard_normal(size) for word in words]).reshape(-1, size)


def _power(symmetric: np.ndarray, exponent: float) -> np.ndarray:
    """A power of the matrix's absolute value; directions without weight stay without."""
    values, vectors = np.linalg.eigh((symmetric + symmetric.T) / 2)
    values = np.abs(values)
    kept = values > 1e-12 * values.max(initial=0)
    return (vectors[:, kept] * values[kept] ** exponent) @ vectors[:, kept].T


def _multiply(blocks: RDD, state: RDD, turn: np.ndarray, parts: int) -> RDD:
    """The table of pairs times the words' vectors, which are turned by ``turn`` first."""
    def send(x):
        (words, _, _, needed), vectors = x
        turned = vectors @ turn
        for part, places in enumerate(needed):
            if places:
                yield part, (words[places], turned[places])

    def step(x):
        (words, places, weights, _), news = x
        if not len(words):
            return np.zeros((0, len(turn)))
        order = np.argsort(np.concatenate([number for number, _ in news]))
        near = np.concatenate([vectors for _, vectors in news])[order]
        return np.array([w @ near[p] for p, w in zip(places, weights)])

    return blocks.zip(gather(blocks.zip(state).flatMap(send), parts)).map(step)


def _sum(products: RDD) -> np.ndarray:
    """The sum of small square matrices, one a block."""
    return np.sum(products.collect(), axis=0)


def learn(weights: DataFrame, size: int, seed: int) -> DataFrame:
    """``id, features``: vectors of ``size`` numbers, whose products come near the ``weights`` of pairs (``row, column, weight``).

    Each pair is given in both orders. Words are numbered from 0.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = weights.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-weights.count() // BLOCK_PAIRS))
    rows = weights.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("column", "weight"))).alias("near")).select(
        "row", "near.column", "near.weight")
    blocks = rows.rdd.map(lambda r: (r[0] % parts, (r[0], np.array(r[1], np.int64), np.array(r[2])))).partitionBy(parts, int).mapPartitions(
        _block(parts)).persist(StorageLevel.MEMORY_AND_DISK)
    state, turn = blocks.map(lambda block: _start(block[0], size, seed)), np.eye(size)
    for _ in range(ROUNDS):
        better = _multiply(blocks, state, turn, parts).persist(StorageLevel.MEMORY_AND_DISK)
        turn = _power(_sum(better.map(lambda vectors: vectors.T @ vectors)), -0.5)
        state.unpersist()
        state = better
    strength = _sum(state.zip(_multiply(blocks, state, turn, parts)).map(lambda x: (x[0] @ turn).T @ x[1]))
    turn = turn @ _power(strength, 0.5)
    found = blocks.zip(state).flatMap(lambda x: zip(x[0][0].tolist(), (x[1] @ turn).tolist()))
    return spark.createDataFrame(found, "id long, features array<double>", verifySchema=False)
