"""Data-quality and overview reports: key collisions, re-crawled profiles, topic overview,
approximate audience sizes and engagement quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.codes import comment_key


def key_collisions(comments: DataFrame) -> DataFrame:
    """Distinct (message_id, uid) pairs whose glued key is equal, one row per unordered pair.

    The pairs are joined on the glued key. A key string of length L can be split into at
    most L + 1 pairs, so every join group is bounded by the key length, not by the data.
    """
    pairs = comments.select("message_id", "uid").distinct().withColumn(
        "row_key", comment_key(F.col("message_id"), F.col("uid")))
    a = pairs.select("row_key", F.col("message_id").alias("message_id_a"), F.col("uid").alias("uid_a"))
    b = pairs.select("row_key", F.col("message_id").alias("message_id_b"), F.col("uid").alias("uid_b"))
    joined = a.join(b, "row_key")
    first = (F.col("message_id_a") < F.col("message_id_b")) | (
        (F.col("message_id_a") == F.col("message_id_b")) & (F.col("uid_a") < F.col("uid_b")))
    return joined.where(first).select("row_key", "message_id_a", "uid_a", "message_id_b", "uid_b")


def duplicate_profile_versions(users: DataFrame) -> DataFrame:
    """Uids with at least two accepted profile records."""
    return (users.groupBy("uid").agg(
        F.count("*").alias("records"),
        F.count_distinct("followers").alias("distinct_followers"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"))
        .where(F.col("records") >= 2))


def approx_topic_audience(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact comment records and a HyperLogLog++ estimate of distinct commenters."""
    return comments.groupBy("topic").agg(
        F.count("*").alias("comments"),
        F.approx_count_distinct("uid", rsd).alias("commenters"))


def approx_engagement_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: stored posts and approximate median and 90th percentile of likes."""
    q = F.percentile_approx("likes", [0.5, 0.9], accuracy)
    return store.groupBy("topic").agg(F.count("*").alias("posts"), q.alias("_q")).select(
        "topic", "posts", F.col("_q")[0].cast("bigint").alias("p50_likes"),
        F.col("_q")[1].cast("bigint").alias("p90_likes"))


def topic_overview(store: DataFrame, comments: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Per topic: stored posts, comment records, distinct commenters and the top word.

    ``word_counts`` holds (topic, word, number); the top word is the largest number, ties
    to the smallest word.
    """
    posts = store.groupBy("topic").agg(F.count("*").alias("posts"))
    talk = comments.groupBy("topic").agg(F.count("*").alias("comments"),
                                         F.count_distinct("uid").alias("commenters"))
    top = word_counts.groupBy("topic").agg(
        F.min_by("word", F.struct((-F.col("number")).alias("n"), F.col("word").alias("w"))).alias("top_word"))
    joined = posts.join(talk, "topic", "full").join(top, "topic", "left")
    return joined.select(
        "topic",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("commenters", F.lit(0)).cast("bigint").alias("commenters"),
        "top_word")
