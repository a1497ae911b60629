"""Streaming jobs: the live word cloud equals the batch word counts whatever the batch
boundaries and across a restart; topic ids are stable; log cleaning drops redeliveries."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodlens.operators import words
from moodlens.plans import queries
from moodlens.plans.text import comment_tokens, text_kit
from moodlens.sources import batches
from moodlens.streaming import feeds, wordcloud


def _split_table(src: str, dest: str, parts: int, order: str) -> list[str]:
    table = pq.read_table(src).sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_live_word_cloud_survives_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, source = f"{root}/staging", f"{root}/source"
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_table(f"{small_dir}/comment_records.parquet", staging, 4, "record_id")
    paths = wordcloud.LivePaths(f"{root}/store", f"{root}/index", f"{root}/quarantine", f"{root}/ckpt")
    kit = text_kit(spark, small_dir)

    def run(batch_files):
        for f in batch_files:
            os.link(f, os.path.join(source, os.path.basename(f)))
        qs = wordcloud.start_live_word_cloud(spark, source, paths, kit, trigger="availableNow",
                                             max_files_per_trigger=1)
        wordcloud.run_until_caught_up(qs)

    run(files[:2])
    first_ids = {r.topic: r.topic_id for r in wordcloud.topic_index(spark, paths.index).collect()}
    run(files[2:])
    live = {(r.topic, r.word): (r.topic_id, r.number) for r in wordcloud.live_counts(spark, paths).collect()}
    batch = {(r.topic, r.word): r.number
             for r in words.topic_word_counts(comment_tokens(spark, small_dir, kit), 1).collect()}
    assert {k: v[1] for k, v in live.items()} == batch
    index = {r.topic: r.topic_id for r in wordcloud.topic_index(spark, paths.index).collect()}
    assert all(index[t] == i for t, i in first_ids.items())
    assert len(set(index.values())) == len(index) and all(index.values())
    comment_topics = {r.topic for r in queries.parse_comments(spark, small_dir).select("topic").distinct().collect()}
    assert set(index) == comment_topics
    assert all(tid == index[t] for (t, _), (tid, _) in live.items())
    topic = next(iter(sorted(index)))
    looked = {r.word: r.number for r in wordcloud.lookup_topic(spark, paths, topic).collect()}
    assert looked == {w: n for (t, w), n in batch.items() if t == topic}
    assert wordcloud.lookup_topic(spark, paths, "no such topic").count() == 0


def test_replayed_batch_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = wordcloud.LivePaths(f"{root}/store", f"{root}/index", f"{root}/q", f"{root}/c")
    batch = spark.createDataFrame([("t", "好", 3), ("t", "差", 1)], "topic string, word string, count bigint")
    write = wordcloud._append_counts(paths.store)
    write(batch, 0)
    write(batch, 0)
    index = wordcloud._index_topics(paths.index, paths.quarantine)
    parsed = spark.createDataFrame([(1, "t", None)], "record_id bigint, topic string, reason string")
    index(parsed, 0)
    index(parsed, 0)
    got = sorted((r.topic, r.word, r.number) for r in wordcloud.live_counts(spark, paths).collect())
    assert got == [("t", "好", 3), ("t", "差", 1)]
    assert wordcloud.topic_index(spark, paths.index).count() == 1


def test_clean_log_stream_restart_without_duplicates(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, source = f"{root}/staging", f"{root}/source"
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_table(f"{small_dir}/feed_records.parquet", staging, 3, "sent_at")
    for i, chunk in enumerate((files[:1], files[1:])):
        for f in chunk:
            os.link(f, os.path.join(source, os.path.basename(f)))
        feeds.start_clean_logs(spark, source, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = feeds.cleaned_logs(spark, f"{root}/out")
    assert got.count() == got.select("partition", "offset").distinct().count()
    raw = spark.read.parquet(f"{small_dir}/feed_records.parquet").where(F.col("topic") == "app_log")
    expected = raw.select("partition", "offset", F.lit("logProcessor").alias("key"),
                          feeds.log_payload(F.col("value").cast("string")).alias("value")).distinct()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_batch_word_counts_sum_to_feed(spark, small_dir):
    """Every message counts, and a redelivered one counts once."""
    from moodlens.plans import live
    got = live.stream_batch_word_counts(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/feed_records.parquet").where(F.col("topic") == "word_feed")
    n_words = raw.dropDuplicates(["partition", "offset"]).select(F.explode(F.split(F.col("value").cast("string"), " ", -1)).alias("w")).where(
        F.length("w") > 0).count()
    assert got.agg(F.sum("count")).collect()[0][0] == n_words


def test_redelivered_messages_are_found_by_their_offsets(spark, monkeypatch):
    """Made-up offsets: across blocks, with gaps, in any order, and with a batch that runs again."""
    monkeypatch.setattr(feeds, "BLOCK_OFFSETS", 10)
    monkeypatch.setattr(feeds, "MOST_PIECES", 2)
    seen, known = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/seen", set()
    rounds = [[0, 1, 2, 9, 10, 11], [2, 3, 11, 12, 12], [25, 8, 7], [4, 5, 6, 40, 9], list(range(0, 45)), [44, 45]]
    for batch_id, offsets in enumerate(rounds):
        messages = [(p, o) for o in offsets for p in (0, 1) if (o + p) % 3]
        batch = spark.createDataFrame(messages, "partition int, offset long")
        for _ in range(2):
            found = sorted(map(tuple, feeds.new_messages(batch, batch_id, seen).collect()))
            assert found == sorted(set(messages) - known)
        known |= set(messages)
    assert len(batches.current_pieces(spark, seen)) < len(rounds)
