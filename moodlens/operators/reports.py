"""Report queries over the post store: search, time ranges, topic volume and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.codes import post_day


def search_posts(store: DataFrame, term: str | None) -> DataFrame:
    """Rows whose topic matches SQL pattern '%term%'; '%' and '_' in the term stay live.

    A null or empty term matches every row. Matching is case-sensitive, and a backslash stands for itself.
    """
    if term is None or term == "":
        return store
    return store.where(F.col("topic").like("%" + term.replace("\\", "\\\\") + "%"))


def filter_time(posts: DataFrame, start: str | None, stop: str | None, col: str = "create_time") -> DataFrame:
    """Inclusive range on the creation time compared as text; empty bounds are ignored."""
    out = posts
    if start:
        out = out.where(F.col(col) >= F.lit(start))
    if stop:
        out = out.where(F.col(col) <= F.lit(stop))
    return out


def topic_counts(posts: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Posts per topic within the optional time range."""
    return filter_time(posts, start, stop).groupBy("topic").agg(F.count("*").alias("num"))


def with_day(posts: DataFrame) -> DataFrame:
    return posts.withColumn("day", post_day(F.col("create_time")))


def topic_daily_counts(posts: DataFrame, topic: str | None, start: str | None, stop: str | None) -> DataFrame:
    """Posts per topic per day; every filter optional; empty days are not filled."""
    rows = posts
    if topic:
        rows = rows.where(F.col("topic") == F.lit(topic))
    rows = with_day(filter_time(rows, start, stop))
    return rows.groupBy("topic", "day").agg(F.count("*").alias("num"))


def engagement_series(store: DataFrame, term: str | None) -> DataFrame:
    """Per matching post: topic, id and the three engagement counts."""
    return search_posts(store, term).select("topic", "message_id", "reposts", "n_comments", "likes")


def lookup_by_key(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Rows whose key equals one of ``values`` (a pushed-down IN filter)."""
    return df.where(F.col(key).isin(list(dict.fromkeys(values))))


def lookup_by_key_table(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose key appears in a table of keys (a left semi join)."""
    return df.join(keys.select(F.col(keys.columns[0]).alias(key)), key, "left_semi")


def scan_where(df: DataFrame, key: str, column: str | None, value: str | None) -> DataFrame:
    """The whole table, or the rows whose column as text equals ``value``.

    Returns ``(key, value)`` with the column's text as ``value``.
    """
    if column is None:
        return df.select(key, F.lit(None).cast("string").alias("value"))
    text = F.col(column).cast("string")
    return df.where(text == F.lit(value)).select(key, text.alias("value"))


def results_of_topic(df: DataFrame, topic: str, topic_col: str = "topic") -> DataFrame:
    """One topic's rows of a result table."""
    return df.where(F.col(topic_col) == F.lit(topic))
