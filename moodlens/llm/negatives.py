"""Hard negatives by bounds along a spanning tree of the anchors.

Each block of anchors hangs in a minimum spanning tree whose root is the origin, where every score
is 0. A row's score can change along an edge by no more than the edge's length times the row's own.
So its score at a parent bounds the one at a child, and only rows whose bounds overlap the window
that an anchor looks for are scored anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.common import some_rows, stored
from moodlens.llm.neighbours import Tree, bundles

SAMPLE_ROWS = 20_000
# Most anchors in a tree, most numbers in the vectors of a block of rows, and most scores held at once.
TREE_ANCHORS, BLOCK_NUMBERS, SCORES = 1024, 1 << 22, 1 << 22
FOUND = "anchor_id long, positive_id long, positive_rank int, positive_score double, vec_id long, score double"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parent and edge length of each vector in the minimum spanning tree from the origin.

    Parents come before their children and are numbered in that order; -1 is the origin.
    """
    squares = (vectors ** 2).sum(axis=1)
    near, parent = squares.copy(), np.full(len(vectors), -1)
    place, order = np.full(len(vectors) + 1, -1), []
    waiting = np.ones(len(vectors), bool)
    for n in range(len(vectors)):
        at = int(np.where(waiting, near, np.inf).argmin())
        waiting[at], place[at] = False, n
        order.append(at)
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = waiting & (distance < near)
        near[closer], parent[closer] = distance[closer], at
    from_ = np.where((parent >= 0)[:, None], vectors[parent], 0.0)
    return np.array(order), place[parent], np.sqrt(((vectors - from_) ** 2).sum(axis=1))


def sweep(anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray, vectors: np.ndarray,
          wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor's number, its scores, and the rows of ``vectors`` for which these are exact.

    ``wanted`` gets an anchor's number and the least and greatest score that each row can have
    there, and marks the rows to score.
    """
    lengths = np.sqrt((vectors ** 2).sum(axis=1)) * (1 + 1e-9)  # what rounding can take from a bound
    middle, reach = np.zeros((2, len(anchors) + 1, len(vectors)))  # the last row is the origin
    for i, (anchor, parent, edge) in enumerate(zip(anchors, parents, edges)):
        middle[i] = middle[parent]
        reach[i] = reach[parent] + edge * lengths
        rows = np.flatnonzero(wanted(i, middle[i] - reach[i], middle[i] + reach[i]))
        if 4 * len(rows) > len(vectors):  # then one product over all of them is faster, and bounds the children better
            middle[i], reach[i] = vectors @ anchor, 0
        else:
            middle[i, rows], reach[i, rows] = vectors[rows] @ anchor, 0
        yield i, middle[i], rows


def first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, highest first, ties by smaller id."""
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def find_positives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int) -> Iterator[tuple]:
    """``anchor_id, ids, scores`` of the ``k`` best rows of each anchor's label."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        alike = (labels == own_labels[i]) & (ids != own_ids[i])
        least = np.partition(low[alike], -k)[-k] if alike.sum() > k else -np.inf
        return alike & (high >= least)

    for i, scores, near in sweep(np.stack(anchors["embedding"]), anchors["parent"], anchors["edge"], np.stack(rows["embedding"]), wanted):
        best = first(near, scores, ids, k)
        yield own_ids[i], ids[best], scores[best]


def find_negatives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int, low_share: int, high_share: int) -> Iterator[tuple]:
    """``anchor_id, positive, ids, scores`` of the ``k`` best rows of other labels in each positive's window."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    # A negative score times a share gives a window that ends before it begins.
    windows = [[(low_share * p["score"], high_share * p["score"], p) for p in found if low_share * p["score"] <= high_share * p["score"]]
               for found in anchors["positives"]]

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if not windows[i]:
            return np.zeros(len(ids), bool)
        return (labels != own_labels[i]) & (100 * high >= min(w[0] for w in windows[i])) & (100 * low <= max(w[1] for w in windows[i]))

    for i, scores, near in sweep(np.stack(anchors["embedding"]), anchors["parent"], anchors["edge"], np.stack(rows["embedding"]), wanted):
        for least, most, positive in windows[i]:
            inside = near[(100 * scores[near] >= least) & (100 * scores[near] <= most)]
            best = first(inside, scores, ids, k)
            yield own_ids[i], positive, ids[best], scores[best]


def _in_slices(rows: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """The anchors in tree order with so many rows at a time that their scores fit."""
    if len(rows) and len(anchors):
        anchors = anchors.sort_values("node")
        step = max(1, SCORES // len(anchors))
        for at in range(0, len(rows), step):
            yield rows.iloc[at:at + step], anchors


def _flat(found: list[tuple]) -> pd.DataFrame:
    """One row per id, from tuples of an anchor, its positive, ids and scores."""
    sizes = [len(ids) for *_, ids, _ in found]
    positives = [p or {"vec_id": None, "rank": None, "score": None} for _, p, *_ in found]
    repeated = {"anchor_id": [a for a, *_ in found], "positive_id": [p["vec_id"] for p in positives],
                "positive_rank": [p["rank"] for p in positives], "positive_score": [p["score"] for p in positives]}
    table = pd.DataFrame({name: pd.Series(values, dtype=object).repeat(sizes).to_numpy() for name, values in repeated.items()})
    table["vec_id"] = np.concatenate([ids for *_, ids, _ in found] or [np.empty(0, int)])
    table["score"] = np.concatenate([scores for *_, scores in found] or [np.empty(0)])
    return table


def hang_anchors(anchors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``anchors`` with ``block`` and their place in the block's spanning tree: ``node, parent, edge``.

    A k-means tree, fitted on a random sample of about ``sample_rows`` anchors, brings near ones together.
    """
    sample = np.stack(some_rows(anchors.select("embedding"), sample_rows).toPandas()["embedding"])
    clusters = anchors.sparkSession.sparkContext.broadcast(Tree(sample, leaf_rows=TREE_ANCHORS // 4))

    @F.pandas_udf("int")
    def leaf(embedding: pd.Series) -> pd.Series:
        return pd.Series(clusters.value.place(np.stack(embedding)))

    placed = stored(anchors.withColumn("leaf", leaf("embedding")), "anchors")
    counts = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    start, count = bundles(np.array([counts.get(i, 0) for i in range(clusters.value.leaves)]), TREE_ANCHORS)

    def of_leaf(numbers: np.ndarray) -> F.Column:
        return F.get(F.array(*map(F.lit, numbers.tolist())), F.col("leaf"))

    def hang(block: pd.DataFrame) -> pd.DataFrame:
        order, parent, edge = spanning_tree(np.stack(block["embedding"]))
        return block.iloc[order].assign(node=range(len(block)), parent=parent[order], edge=edge[order])

    blocks = placed.withColumn("block", (of_leaf(start) + F.pmod(F.xxhash64("vec_id"), of_leaf(count))).cast("int")).drop("leaf")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema) + ", node int, parent int, edge double"
    return stored(blocks.groupBy("block").applyInPandas(hang, schema), "anchor-trees")


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_share: int = 30, high_share: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, ``label`` and ``embedding``; others columns play no part. A score is
    the inner product with the anchor. Higher scores come first, ties by smaller ``vec_id``. An anchor's
    positives are its first ``positives`` rows of the same label, and a positive's negatives the first
    ``negatives`` rows of other labels whose scores are ``low_share`` to ``high_share`` percent of its
    own, both included. A positive with a score below 0 has none.

    The result is exact for whole numbers whose scores stay below 2^46. Rows with a null id, label or
    vector, or with any component that is null or not finite, take no part. A row with an anchor's id is
    never its positive. Rows with the same id count each; of such anchors, the one with the smallest
    label and vector counts. All vectors have the same length. No anchors or no rows give no result.
    """
    def clean(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
            "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))

    spark = rows.sparkSession
    anchors = clean(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")).select("vec_id", "a.*")
    anchors, rows = stored(anchors, "anchors"), clean(rows)
    one = anchors.first()
    if one is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    trees = hang_anchors(anchors)
    n_trees = trees.agg(F.max("block")).first()[0] + 1
    block_rows = max(1, BLOCK_NUMBERS // max(1, len(one["embedding"])))
    n_blocks = max(-(-rows.count() // block_rows), -(-spark.sparkContext.defaultParallelism // n_trees))

    def every(number: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).withColumn("block", every(n_trees))

    def compare(asking: DataFrame, search: Callable[..., pd.DataFrame]) -> DataFrame:
        return dealt.groupBy("block", "part").cogroup(
            asking.withColumn("part", every(n_blocks)).groupBy("block", "part")).applyInPandas(search, FOUND)

    def alike(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return _flat([(a, None, ids, scores) for part in _in_slices(held, asking) for a, ids, scores in find_positives(*part, positives)])

    def unlike(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return _flat([f for part in _in_slices(held, asking) for f in find_negatives(*part, negatives, low_share, high_share)])

    best = [F.desc("score"), "vec_id"]
    near = compare(trees, alike).withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*best)))
    near = near.where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("vec_id", "rank", "score")).alias("positives"))
    asking = stored(trees.join(near.hint("merge"), F.col("anchor_id") == F.col("vec_id")).drop("anchor_id"), "positives")
    order = Window.partitionBy("anchor_id", "positive_rank").orderBy(*best)
    found = compare(asking, unlike).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
