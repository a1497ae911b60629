"""Deal rows into shards of exact sizes as one uniform random permutation.

A permutation of all rows sends a certain number of each input block's rows to each part of the
result. These numbers follow the multivariate hypergeometric law, so they are drawn first. Every
block then permutes its own rows among them, the rows are exchanged, and every part permutes what
it has received. No task sees more than one block or one part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import stored

PART_ROWS = 100_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many good items a sample without replacement holds; exact at any population.

    numpy stops at populations of a billion. Give each item a random mark and let the sample be
    the smallest marks: the middle good item's mark then tells on which side the sample ends.
    """
    taken = 0
    while good and sample and good + bad >= 10 ** 9:
        middle = (good + 1) // 2
        below = int(rng.binomial(bad, rng.beta(middle, good - middle + 1)))
        if middle + below <= sample:
            taken, sample, good, bad = taken + middle, sample - middle - below, good - middle, bad - below
        else:
            good, bad = middle - 1, below
    return taken + (int(rng.hypergeometric(good, bad, sample)) if good and sample else 0)


def deal(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """Numbers of ``n`` rows that fall into parts with ``room`` places."""
    total = int(room.sum())
    if total < 10 ** 9:
        return rng.multivariate_hypergeometric(room, n, method="marginals")
    out = np.zeros_like(room)
    for j, places in enumerate(map(int, room)):
        total -= places
        out[j] = hypergeometric(rng, places, total, n)
        n -= int(out[j])
    return out


def block_counts(block: int, starts: np.ndarray, room: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The communication matrix's row of ``block``, and the sum of the rows before it.

    The blocks are halved again and again, and the places dealt between the halves. Any task can
    so find its own row from the blocks' sizes, and always finds the same.
    """
    low, high, before = 0, len(starts) - 1, np.zeros_like(room)
    while high - low > 1:
        middle = (low + high) // 2
        left = deal(np.random.default_rng([seed, low, high]), room, int(starts[middle] - starts[low]))
        if block < middle:
            high, room = middle, left
        else:
            low, room, before = middle, room - left, before + left
    return room, before


def part_sizes(rows: int, shards: int, part_rows: int) -> np.ndarray:
    """Sizes of the parts of each shard, a row per shard; shard sizes differ by one at most."""
    parts = max(1, -(-rows // (shards * part_rows)))
    sizes = np.full((shards, parts), 0, dtype=np.int64)
    for s in range(shards):
        mine = rows // shards + (s < rows % shards)
        sizes[s] = mine // parts + (np.arange(parts) < mine % parts)
    return sizes


class Permutation:
    """Places of the rows of each block, and their final order in each part."""

    def __init__(self, starts: np.ndarray, sizes: np.ndarray, seed: int):
        self.starts, self.room, self.seed = starts, sizes.ravel(), seed
        self.first = (np.cumsum(sizes, axis=1) - sizes).ravel()
        self.last: dict = {}

    def places(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The part of each row of ``block``, and its place among all rows that the part gets."""
        if ("block", block) not in self.last:
            counts, before = block_counts(block, self.starts, self.room, self.seed)
            part = np.random.default_rng([self.seed, block]).permutation(np.repeat(np.arange(len(self.room)), counts))
            order = np.argsort(part, kind="stable")
            at = np.empty(len(part), dtype=np.int64)
            at[order] = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
            self.last = {("block", block): (part, at + before[part])}
        return self.last["block", block]

    def slots(self, part: int) -> np.ndarray:
        """The slot in its shard of each place of ``part``."""
        if ("part", part) not in self.last:
            rng = np.random.default_rng([self.seed, part, 1])
            self.last = {("part", part): self.first[part] + rng.permutation(int(self.room[part]))}
        return self.last["part", part]


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 7, part_rows: int = PART_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot`` (0, 1, ... in each shard).

    Every assignment of rows to places is equally likely. Shards hold equally many rows, or one
    more. Nulls, repeated and equal rows are rows like any other; an empty table stays empty.
    Columns named shard or slot are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    fixed = stored(rows.select(*kept, F.spark_partition_id().alias("_block"),
                               F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")), "shard-input")
    found = {r["_block"]: r["count"] for r in fixed.groupBy("_block").count().collect()}
    starts = np.cumsum([0] + [found.get(b, 0) for b in range(max(found, default=0) + 1)])
    sizes = part_sizes(int(starts[-1]), shards, part_rows)
    permutation = Permutation(starts, sizes, seed)

    @F.pandas_udf("part int, at long")
    def place(block: pd.Series, row: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"part": np.zeros(len(block), dtype=np.int32), "at": np.zeros(len(block), dtype=np.int64)})
        for b in block.unique():
            mine = (block == b).to_numpy()
            part, at = permutation.places(int(b))
            out.loc[mine, "part"], out.loc[mine, "at"] = part[row[mine]].astype(np.int32), at[row[mine]]
        return out

    @F.pandas_udf("long")
    def settle(part: pd.Series, at: pd.Series) -> pd.Series:
        out = np.zeros(len(part), dtype=np.int64)
        for p in part.unique():
            mine = (part == p).to_numpy()
            out[mine] = permutation.slots(int(p))[at[mine]]
        return pd.Series(out)

    part, at = F.col("_to.part"), F.col("_to.at")
    return (fixed.withColumn("_to", place("_block", "_row")).repartition(sizes.size, part)
            .select(*kept, F.floor(part / sizes.shape[1]).cast("int").alias("shard"), settle(part, at).alias("slot")))
