"""Hot-post ranking, ranked details, paging and key-ordered previews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weights of the scaled engagement counts in the heat score.
HEAT_WEIGHTS = {"reposts": 0.5, "n_comments": 0.3, "likes": 0.2}


def minmax_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale each column to [0, 1] over all rows; a constant column scales to 0.5.

    The minima and maxima come from one global aggregate (a single small row), applied as
    literals, so the scan is not joined to anything.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    stats = df.agg(*aggs).first()
    out = df
    for c in columns:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        if lo is None or hi is None or lo == hi:
            scaled = F.lit(0.5)
        else:
            scaled = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
        out = out.withColumn(f"scaled_{c}", scaled)
    return out


def heat_score(scaled: DataFrame, weights: dict = HEAT_WEIGHTS) -> DataFrame:
    """Weighted sum of scaled counts, named ``weight``."""
    expr = None
    for c, w in weights.items():
        term = F.lit(w) * F.col(f"scaled_{c}")
        expr = term if expr is None else expr + term
    return scaled.withColumn("weight", expr)


def hot_posts(posts: DataFrame, n: int = 20, weights: dict = HEAT_WEIGHTS) -> DataFrame:
    """The ``n`` heaviest rows by heat, numbered from 0 in ``id``.

    Ties go to the smaller message_id, then the smaller record_id. The sort and limit run
    as a per-partition top-n (TakeOrderedAndProject); numbering happens on those n rows only.
    """
    scored = heat_score(minmax_scale(posts, list(weights)), weights)
    order = [F.col("weight").desc(), F.col("message_id").asc(), F.col("record_id").asc()]
    top = scored.select("message_id", "record_id", "weight").orderBy(*order).limit(n)
    numbered = top.withColumn("id", F.row_number().over(Window.orderBy(*order)) - 1)
    return numbered.select("message_id", "weight", F.col("id").cast("bigint").alias("id"))


def hot_post_details(ranking: DataFrame, store: DataFrame) -> DataFrame:
    """Ranked posts with their stored details, ordered by rank (``id + 1``)."""
    details = store.select("message_id", "topic", "create_time", "user_name", "text",
                           "reposts", "n_comments", "likes")
    joined = ranking.join(details, "message_id", "left")
    return joined.select(
        (F.col("id") + 1).alias("rank"), "message_id", "weight", "topic", "create_time",
        "user_name", "text", "reposts", "n_comments", "likes").orderBy("rank")


def paginate(df: DataFrame, order: list[str], page: int = 1, size: int = 15) -> DataFrame:
    """One page of ``df`` sorted by ``order``, with page metadata.

    The page is clamped into [1, pages]. Row positions are 1-based. The total comes from one
    count; the page itself is an ordered offset and limit.
    """
    total = df.count()
    if total == 0:
        return df.limit(0).select(
            "*", *[F.lit(None).cast("bigint").alias(c) for c in
                   ("page_num", "page_size", "total_rows", "pages", "first_row", "last_row")])
    pages = math.ceil(total / size)
    used = min(max(page if page is not None else 1, 1), pages)
    first = (used - 1) * size + 1
    last = min(used * size, total)
    rows = df.orderBy(*order).offset(first - 1).limit(size)
    meta = {"page_num": used, "page_size": size, "total_rows": total, "pages": pages,
            "first_row": first, "last_row": last}
    return rows.select("*", *[F.lit(v).cast("bigint").alias(k) for k, v in meta.items()])


def first_by_key(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest keys (string order)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked from 1.

    ``row_number() <= k`` lets the planner insert a partial group limit before the shuffle,
    so each map task forwards at most k rows per group and a hot group never reaches one
    reducer whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
