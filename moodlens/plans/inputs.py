"""Typed views of the raw input tables in a data folder.

The parsed views are plans over the raw tables. The keyed stores are written once for each state of
their input files and then read, so reports scan them with pruned columns and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import parse, store
from moodlens.sources.inputs import input_table
from moodlens.sources.reference import labelled_corpus, stop_word_list
from moodlens.sources.storage import stored_once


def posts(spark: SparkSession, data_dir: str, tolerant: bool = False) -> DataFrame:
    return parse.parse_posts(input_table(spark, data_dir, "post_records"), tolerant)[0]


def post_rejects(spark: SparkSession, data_dir: str, tolerant: bool = False) -> DataFrame:
    return parse.parse_posts(input_table(spark, data_dir, "post_records"), tolerant)[1]


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_comments(input_table(spark, data_dir, "comment_records"))[0]


def comment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_comments(input_table(spark, data_dir, "comment_records"))[1]


def users(spark: SparkSession, data_dir: str, tolerant: bool = False) -> DataFrame:
    return parse.parse_users(input_table(spark, data_dir, "user_records"), tolerant)[0]


def user_rejects(spark: SparkSession, data_dir: str, tolerant: bool = False) -> DataFrame:
    return parse.parse_users(input_table(spark, data_dir, "user_records"), tolerant)[1]


def commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_topic_commenters(input_table(spark, data_dir, "commenter_records"))[0]


def _store(spark: SparkSession, data_dir: str, name: str, table: str, key: str, build) -> DataFrame:
    """A keyed store whose files each hold a range of the key, in order, so that a lookup by key skips
    all but a few of them by their statistics."""
    return stored_once(spark, f"{name}-by-{key}", f"{data_dir.rstrip('/')}/{table}.parquet",
                       lambda: build().repartitionByRange(key).sortWithinPartitions(key))


def post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "posts", "post_records", "message_id", lambda: store.post_store(posts(spark, data_dir)))


def tolerant_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "tolerant_posts", "post_records", "message_id",
                  lambda: store.post_store(posts(spark, data_dir, tolerant=True)))


def comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "comments", "comment_records", "message_id",
                  lambda: store.comment_store(comments(spark, data_dir)))


def user_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "users", "user_records", "uid", lambda: store.user_store(users(spark, data_dir)))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_word_list(input_table(spark, data_dir, "stop_words"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "lexicon")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_corpus(input_table(spark, data_dir, "labelled_texts"))
