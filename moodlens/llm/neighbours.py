"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a sample, and every vector goes to one of its leaves. A query walks the tree
best bin first: a priority queue gives the node whose centre lies nearest, until enough leaves are
found. How far a query may widen its search is set on the sample, where the true neighbours are known.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.common import some_rows, stored

SAMPLE_ROWS, BRANCHES, LEAF_ROWS = 20_000, 8, 300
RECALL = 0.96
# Most vectors and most queries that one task compares, and most scores that it holds at once.
BUNDLE_ROWS, QUERY_ROWS, SCORES = 65_536, 65_536, 1 << 22


class Tree:
    """Centres of nested clusters. A node is a centre, its children and, if it has none, a leaf number."""

    def __init__(self, vectors: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS, seed: int = 3):
        self.centres, self.children, self.leaf = [vectors.mean(axis=0)], [[]], [-1]
        self.leaves = 0
        rng = np.random.default_rng(seed)
        waiting = [(0, vectors)]
        while waiting:
            node, rows = waiting.pop()
            groups = self._split(rows, branches, rng) if len(rows) > leaf_rows else []
            if len(groups) < 2:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for group in groups:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), group))
                self.centres.append(group.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> list[np.ndarray]:
        centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
        for _ in range(rounds):
            nearest = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
            centres = np.array([rows[nearest == j].mean(axis=0) for j in np.unique(nearest)])
        nearest = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        return [rows[nearest == j] for j in np.unique(nearest)]

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree, always to the nearest centre."""
        out, waiting = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
            elif len(rows):
                centres = self.centres[self.children[node]]
                nearest = (vectors[rows] @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
                waiting += [(child, rows[nearest == j]) for j, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray, margin: float, sizes: np.ndarray, least: int) -> list[int]:
        """Leaves in best-bin-first order.

        Ends once the best node left lies more than ``margin`` below the best leaf, and the leaves
        so far hold ``least`` vectors by ``sizes``.
        """
        scores = self.centres @ query
        queue, found, held, top = [(-scores[0], 0)], [], 0, None
        while queue:
            score, node = heapq.heappop(queue)
            if top is not None and -score < top - margin and held >= least:
                break
            if self.leaf[node] < 0:
                for child in self.children[node]:
                    heapq.heappush(queue, (-scores[child], child))
            else:
                found.append(self.leaf[node])
                held += sizes[self.leaf[node]]
                top = -score if top is None else max(top, -score)
        return found


def calibrate(tree: Tree, vectors: np.ndarray, k: int, recall: float = RECALL, queries: int = 300) -> float:
    """The smallest margin with which the leaves visited hold ``recall`` of the sample's true neighbours."""
    leaves = tree.place(vectors)
    sizes = np.bincount(leaves, minlength=tree.leaves)
    picked = np.linspace(0, len(vectors) - 1, min(queries, len(vectors))).astype(int)
    scores = vectors[picked] @ vectors.T
    scores[np.arange(len(picked)), picked] = -np.inf
    near = leaves[np.argsort(-scores, axis=1)[:, :min(k, len(vectors) - 1)]]
    low, high = 0.0, 2.0 * float(np.abs(tree.centres @ vectors[picked].T).max()) + 1e-9
    for _ in range(12):
        middle = (low + high) / 2
        hit = np.mean([np.isin(n, tree.visit(vectors[q], middle, sizes, k + 1)).mean() for q, n in zip(picked, near)])
        low, high = (low, middle) if hit >= recall else (middle, high)
    return high


def usable(vector) -> F.Column:
    """Whether a vector has a length and only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def bundles(sizes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack neighbouring leaves into bundles of about ``rows`` vectors: each leaf's first bundle and its number of bundles.

    A leaf of more than ``rows`` vectors is dealt over bundles of its own.
    """
    count = np.maximum(1, -(-sizes // rows))
    first, at, held = np.zeros(len(sizes), int), 0, 0
    for leaf, size in enumerate(sizes):
        if held and held + size > rows:
            at, held = at + 1, 0
        first[leaf] = at
        if count[leaf] > 1:
            at, held = at + int(count[leaf]), 0
        else:
            held += int(size)
    return first, count


def nearest(rows: pd.DataFrame, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors by inner product among the leaves that it visits, itself left out.

    Ties go to the smaller id.
    """
    rows = rows.sort_values("leaf")
    ids, vectors, leaf = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), rows["leaf"].to_numpy()
    starts = np.flatnonzero(np.diff(leaf, prepend=-1))
    ends = np.append(starts[1:], len(leaf))
    found: list[tuple] = []
    step = max(1, SCORES // len(ids))
    for low in range(0, len(asking), step):
        part = asking.iloc[low:low + step]
        query_ids, queries = part["query_id"].to_numpy(), np.stack(part["embedding"])
        scores = np.full((len(part), len(ids)), -np.inf)
        visited = part["leaves"].to_list()
        for start, end in zip(starts, ends):
            here = np.flatnonzero([leaf[start] in v for v in visited])
            scores[here, start:end] = queries[here] @ vectors[start:end].T
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        edges = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        for query_id, query, row, edge in zip(query_ids, queries, scores, edges):
            # Matrix products round equal vectors differently, so near ties are summed anew, one like the other.
            near = np.flatnonzero((row >= edge - 1e-9 * (1 + abs(edge))) if np.isfinite(edge) else np.isfinite(row))
            exact = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_id), ids[near[best]], exact[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL,
           sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``k`` nearest rows of ``vectors`` found.

    Both tables have ``vec_id`` and ``embedding``. A row is never its own neighbour. Vectors that are
    null, zero or not finite take no part. The tree is fitted on a random sample of about
    ``sample_rows`` vectors, and holds all of them.

    Neighbouring leaves lie together in bundles, one for each core or more. A query goes once to each
    bundle that holds leaves it visits, and gets at most ``k`` rows back from there.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    vectors, queries = clean(vectors), clean(queries)
    context = vectors.sparkSession.sparkContext
    sample = some_rows(vectors, sample_rows).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(sample["embedding"])
    tree = Tree(sample)
    margin = calibrate(tree, sample, k, recall)
    tree = context.broadcast(tree)

    @F.pandas_udf("int")
    def leaf(embedding: pd.Series) -> pd.Series:
        return pd.Series(tree.value.place(np.stack(embedding)))

    placed = stored(vectors.withColumn("leaf", leaf("embedding")), "leaves")
    counts = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    sizes = np.array([counts.get(i, 0) for i in range(tree.value.leaves)])
    first, count = bundles(sizes, min(BUNDLE_ROWS, -(-int(sizes.sum()) // context.defaultParallelism)))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    @F.pandas_udf("array<struct<bundle:int,leaves:array<int>>>")
    def visits(embedding: pd.Series) -> pd.Series:
        out = []
        for query in embedding:
            asked: dict[int, list[int]] = {}
            for n in tree.value.visit(query, margin, sizes, k + 1):
                for bundle in range(first[n], first[n] + count[n]):
                    asked.setdefault(bundle, []).append(n)
            out.append([{"bundle": bundle, "leaves": leaves} for bundle, leaves in asked.items()])
        return pd.Series(out)

    def of_leaf(numbers: np.ndarray) -> F.Column:
        return F.get(F.array(*map(F.lit, numbers.tolist())), F.col("leaf"))

    bundle = (of_leaf(first) + F.pmod(F.xxhash64("vec_id"), of_leaf(count))).cast("int")
    held = placed.withColumn("bundle", bundle).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding", block.alias("block"),
                           F.explode(visits("embedding")).alias("v")).select("query_id", "embedding", "block", "v.*")

    def best(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(rows, asking.assign(leaves=asking["leaves"].map(set)), k)

    found = held.groupBy("bundle", "block").cogroup(asked.groupBy("bundle", "block")).applyInPandas(
        best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
