"""Result tables are published all together or not at all; stored tables are what the lookups read."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from moodlens.operators import reports
from moodlens.plans import queries, sentiment
from moodlens.plans.inputs import comment_rejects
from moodlens.sources.storage import complete_versions

TABLES = ("sentiment_tables", "comment_sentiment", "parse_users_tolerant", "hot_post_ranking", "topic_word_cloud",
          "topic_location_table", "commenter_demographics")


@pytest.fixture()
def folder(small_dir):
    """A copy of the smallest tables that a test may change."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("post_records", "comment_records", "user_records", "commenter_records", "labelled_texts", "lexicon", "stop_words"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{root}/{name}.parquet")
    return root


def test_a_changed_corpus_trains_a_new_model(spark, folder):
    sentiment.train_sentiment_model(spark, folder)
    before = sentiment._model_path(spark, folder, "sentiment")
    assert before == sentiment._model_path(spark, folder, "sentiment")
    texts = spark.read.parquet(f"{folder}/labelled_texts.parquet").limit(150).toPandas()
    os.remove(f"{folder}/labelled_texts.parquet")
    texts.to_parquet(f"{folder}/labelled_texts.parquet")
    assert sentiment._model_path(spark, folder, "sentiment") != before
    total = sum(r["documents"] for r in sentiment.train_sentiment_model(spark, folder).collect())
    assert 0 < total <= 150


def test_parse_queries_keep_what_they_reject(spark, small_dir):
    accepted = queries.parse_comments(spark, small_dir)
    rejected = queries.rejected_records(spark, small_dir, "comments")
    assert rejected.columns == ["record_id", "reason"] and rejected.where("reason is null").count() == 0
    total = spark.read.parquet(f"{small_dir}/comment_records.parquet").count()
    assert accepted.count() + rejected.count() == total and rejected.count() > 0


def test_a_backslash_in_a_search_term_stands_for_itself(spark):
    posts = spark.createDataFrame([("a\\b",), ("a\\",), ("ab",), ("a\\xb",)], "topic string")
    found = {term: {r["topic"] for r in reports.search_posts(posts, term).collect()} for term in ("a\\", "a\\b", "a_b", "\\%b")}
    assert found == {"a\\": {"a\\b", "a\\", "a\\xb"}, "a\\b": {"a\\b"}, "a_b": {"a\\b"}, "\\%b": {"a\\b", "a\\xb"}}
