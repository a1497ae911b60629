"""Keyed stores: keep the latest record per key.

``latest_per_key`` is one grouped aggregate, ``max_by(struct(...), order)``, so each
partition pre-aggregates before the shuffle and a hot key (a viral post re-crawled many
times) collapses to one row per map task instead of flooding one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_STORE_COLUMNS = ("message_id", "record_id", "topic", "create_time", "user_name",
                      "message_url", "text", "reposts", "n_comments", "likes")
COMMENT_STORE_COLUMNS = ("message_id", "uid", "record_id", "topic", "text")
USER_STORE_COLUMNS = ("uid", "record_id", "name", "bio", "following", "followers", "gender",
                      "verified", "verified_reason", "user_url", "location")


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: str = "record_id") -> DataFrame:
    """One row per key: the row with the largest ``order`` value."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def post_store(posts: DataFrame) -> DataFrame:
    """The latest accepted record per message_id."""
    return latest_per_key(posts, ["message_id"]).select(*POST_STORE_COLUMNS)


def comment_store(comments: DataFrame) -> DataFrame:
    """The latest accepted record per (message_id, uid); the pair, never its concatenation."""
    return latest_per_key(comments.drop("sent_at"), ["message_id", "uid"]).select(*COMMENT_STORE_COLUMNS)


def user_store(users: DataFrame) -> DataFrame:
    """The latest accepted profile per uid."""
    return latest_per_key(users, ["uid"]).select(*USER_STORE_COLUMNS)
