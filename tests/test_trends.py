"""Keywords, risks and regional opinion against plain-Python counts of the same comments."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from moodlens.plans import queries, sentiment, trends
from tests import reference_python as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_topic_keywords(spark, data_dir):
    counts, overall = defaultdict(Counter), Counter()
    for topic, tokens in ref.filtered_tokens(data_dir).values():
        counts[topic].update(t for t in tokens if t)
        overall.update(t for t in tokens if t)
    expected = {}
    for topic, own in counts.items():
        size = own.total()
        weights = {w: round(n * math.log(n / size / (overall[w] / overall.total())), 6) for w, n in own.items()}
        for rank, word in enumerate(sorted(weights, key=lambda w: (-weights[w], w))[:10], 1):
            expected[topic, rank] = (word, own[word], weights[word])
    got = {(r.topic, r["rank"]): (r.word, r.number, r.weight) for r in trends.topic_keywords(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (word, number, weight) in got.items():
        assert (word, number) == expected[key][:2] and weight == pytest.approx(expected[key][2], abs=2e-6)


def test_risks_and_regional_trend_follow_the_labels(spark, data_dir):
    labels = {r.record_id: r.label for r in sentiment.comment_sentiment(spark, data_dir).collect()}
    topics = defaultdict(Counter)
    for row in queries.parse_comments(spark, data_dir).collect():
        topics[row.topic][labels[row.record_id]] += 1
    risky = {t: n["正面"] / n.total() <= 0.6 for t, n in topics.items()}
    got = trends.topic_risk_report(spark, data_dir).collect()
    assert {r.topic: (r.comments, r.negative, r.risk) for r in got} == {
        t: (n.total(), n["负面"], risky[t]) for t, n in topics.items()}
    assert all(r.risk_topic_share == pytest.approx(sum(risky.values()) / len(risky)) for r in got)

    days = {r.message_id: r.day for r in queries.post_days(spark, data_dir).collect()}
    codes = {r.uid: r.code for r in queries.region_codes(spark, data_dir).collect()}
    expected = defaultdict(Counter)
    for row in queries.comments_with_users(spark, data_dir).collect():
        expected[row.topic, days.get(row.message_id), codes[row.uid]][labels[row.record_id]] += 1
    trend = trends.topic_sentiment_trend_by_region(spark, data_dir).collect()
    assert {(r.topic, r.day, r.code): (r.comments, round(r.positive * r.comments)) for r in trend} == {
        key: (n.total(), n["正面"]) for key, n in expected.items()}
