"""Hourly live counts equal a batch count whatever the micro-batches, across restarts, folds and replays;
a folded store stays whole for readers and writers."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodlens.operators import words
from moodlens.plans import inputs, live, sentiment
from moodlens.plans.text import comment_tokens, text_kit
from moodlens.sources import batches
from moodlens.streaming import hourly, wordcloud
from tests.test_streaming import _split_table


@pytest.fixture()
def feed(small_dir):
    """A folder for a stream to read, and a function that moves the next ``n`` of four files there.

    Files are cut by content, not by time, so each brings comments for hours that are long past.
    """
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/staging")
    os.makedirs(f"{root}/source")
    files = _split_table(f"{small_dir}/comment_records.parquet", f"{root}/staging", 4, "value")

    def more(n: int) -> None:
        for _ in range(n):
            file = files.pop(0)
            os.link(file, f"{root}/source/{os.path.basename(file)}")

    return root, more


def run(spark, root, measure):
    stream = wordcloud.comment_stream(spark, f"{root}/source", max_files_per_trigger=1)
    hourly.start_hourly(stream, f"{root}/job", measure, trigger="availableNow").awaitTermination()


def hour():
    return F.expr("timestamp_seconds(unix_seconds(sent_at) div 3600 * 3600)").alias("hour")


def test_hourly_words_take_in_late_comments(spark, small_dir, feed):
    root, more = feed
    measure = hourly.word_measure(text_kit(spark, small_dir))
    more(2)
    run(spark, root, measure)
    hours = {r["hour"] for r in hourly.hourly_totals(spark, f"{root}/job", measure).collect()}
    hourly.compact_hourly(spark, f"{root}/job", measure)
    assert len(batches.current_pieces(spark, f"{root}/job/store")) == 1
    more(2)
    run(spark, root, measure)
    tokens = comment_tokens(spark, small_dir).select("topic", hour(), F.explode("tokens").alias("word"))
    expected = {tuple(r) for r in tokens.where("word <> ''").groupBy("topic", "hour", "word").count().collect()}
    found = hourly.hourly_totals(spark, f"{root}/job", measure)
    assert found.columns == ["topic", "hour", "word", "number"] and {tuple(r) for r in found.collect()} == expected
    later = spark.read.parquet(*[str(p) for p in sorted(Path(root, "source").iterdir())[2:]]).select(hour()).distinct()
    assert hours & {r["hour"] for r in later.collect()}  # some came after their hour was written
    rejected = {tuple(r) for r in hourly.rejected_records(spark, f"{root}/job").collect()}
    assert rejected and rejected == {tuple(r) for r in inputs.comment_rejects(spark, small_dir).collect()}


def test_hourly_sentiment_equals_the_labels_of_all_comments(spark, small_dir):
    labelled = sentiment.labelled_comments(spark, small_dir).groupBy("topic", hour()).agg(
        F.count("*").alias("comments"), F.count_if(F.col("label") == "正面").alias("positives"))
    expected = {(r["topic"], r["hour"]): (r["comments"], r["positives"]) for r in labelled.collect()}
    found = live.live_topic_sentiment(spark, small_dir)
    assert found.columns == ["topic", "hour", "comments", "positive"]
    assert {(r["topic"], r["hour"]): (r["comments"], round(r["positive"] * r["comments"], 6)) for r in found.collect()} == expected


def test_the_word_cloud_goes_on_with_its_compacted_store(spark, small_dir, feed):
    root, more = feed
    kit, paths = text_kit(spark, small_dir), wordcloud.LivePaths(*[f"{root}/{n}" for n in ("store", "index", "rejected", "progress")])

    def count():
        wordcloud.run_until_caught_up(wordcloud.start_live_word_cloud(spark, f"{root}/source", paths, kit, "availableNow", 1))

    def lookup():
        return {r["word"]: r["number"] for r in wordcloud.lookup_topic(spark, paths, "高温天气").collect()}

    more(3)
    count()
    before, open_reader = lookup(), wordcloud.live_counts(spark, paths)
    held = {tuple(r) for r in open_reader.collect()}
    # A fold that was broken off has no mark of completion, and nobody reads it.
    spark.range(3).write.parquet(f"{paths.store}/first=0/last=2/v=broken")
    os.remove(f"{paths.store}/first=0/last=2/v=broken/_SUCCESS")
    assert lookup() == before
    wordcloud.compact_store(spark, paths)
    assert [p[:2] for p in batches.current_pieces(spark, paths.store)] == [(0, 2)]
    assert lookup() == before and {tuple(r) for r in open_reader.collect()} == held
    assert {tuple(r) for r in wordcloud.live_counts(spark, paths).collect()} == held
    more(1)
    count()
    expected = {(r["topic"], r["word"]): r["number"] for r in words.topic_word_counts(comment_tokens(spark, small_dir), 1).collect()}
    for _ in range(2):
        rows = wordcloud.live_counts(spark, paths).collect()
        assert {(r["topic"], r["word"]): r["number"] for r in rows} == expected
        assert {r["last_batch"] for r in rows} == {0, 1, 2, 3} and all(r["topic_id"] for r in rows)
        wordcloud.compact_store(spark, paths)


def test_a_replayed_batch_counts_once(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    assert batches.read_batches(spark, table, "n long").count() == 0
    for batch in (0, 1, 1, 3):
        batches.write_batches(spark.range(batch + 1).toDF("n"), table, batch)
    assert batches.read_batches(spark, table, "n long").count() == 1 + 2  # batch 2 is not there yet, so 3 has to wait
