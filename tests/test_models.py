"""Model-backed queries: accuracy bounds, label rules and the invariants of topics, word
vectors and clusters."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from moodlens.operators import wordpairs
from moodlens.plans import queries, sentiment
from tests import reference_python as ref


def _bound(task: str, n: int) -> float:
    if n >= 100:
        return 0.85 if task == "sentiment" else 0.80
    if n >= 20:
        return 0.70
    return 0.0


def test_holdout_accuracy(spark, mid_dir):
    corpus = ref.read(mid_dir, "labelled_texts")
    rows = {r.task: r for r in sentiment.sentiment_model_accuracy(spark, mid_dir).collect()}
    for task in ("sentiment", "news"):
        n = sum(1 for r in corpus if r["path"].split("/")[1] == task and r["doc_id"] % 5 == 0
                and r["text"].lstrip("﻿") != "")
        assert rows[task].n_test == n
        assert rows[task].accuracy >= _bound(task, n)


def test_comment_labels(spark, small_dir):
    rows = sentiment.comment_sentiment(spark, small_dir).collect()
    assert {r.label for r in rows} <= {"正面", "负面"}
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text, r.label) == r.label
    again = {r.record_id: r.label for r in sentiment.comment_sentiment(spark, small_dir).collect()}
    assert again == {r.record_id: r.label for r in rows}


def test_served_posts_and_shares(spark, small_dir):
    labels = sentiment.comment_sentiment(spark, small_dir).collect()
    pos, total = Counter(), Counter()
    for r in labels:
        total[r.message_id] += 1
        pos[r.message_id] += r.label == "正面"
    served = sentiment.sentiment_tables(spark, small_dir).collect()
    assert served
    for r in served:
        assert r.post_label in ("正面", "负面")
        assert r.comments == total[r.message_id]
        assert round(r.positive * r.comments) == pos[r.message_id]
    for r in sentiment.post_verdicts(spark, small_dir).collect():
        assert r.verdict == ("正面" if r.positive > 0.6 or r.post_label == "正面" else "负面")
    for r in sentiment.topic_sentiment_by_region(spark, small_dir).collect():
        assert 0 <= r.positive <= 1 and math.isclose(r.positive * r.comments, round(r.positive * r.comments))


def test_categories(spark, small_dir):
    rows = sentiment.post_categories(spark, small_dir).collect()
    assert rows and {r.category for r in rows} <= {"体育", "财经", "科技", "娱乐", "社会"}
    posts = queries.parse_posts_tolerant(spark, small_dir).select("message_id").distinct().count()
    assert len(rows) == posts


def test_near_words_are_counted_in_both_orders(spark):
    texts = [["b", "a", "b"], ["a", "c"], None, [], ["d"], ["a", None, "e", "f"]] * 3
    docs = spark.createDataFrame([(t,) for t in texts], "tokens array<string>").repartition(4)
    want = Counter()
    for text in texts:
        for i, word in enumerate(text or []):
            if word:
                want[word, None] += 1
                want.update((word, other) for j, other in enumerate(text) if other and 0 < abs(i - j) <= 2)
    rows = [tuple(r) for r in wordpairs.near_words(docs, "tokens", 2).collect()]
    assert len(rows) == len(want) and {(word, other): n for word, other, n in rows} == want
