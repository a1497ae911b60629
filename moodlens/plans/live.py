"""Streaming jobs run over a folder of raw tables until they have consumed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.plans.sentiment import task_model
from moodlens.plans.text import text_kit
from moodlens.session import folder_key, work_path
from moodlens.streaming import feeds, hourly, wordcloud


def _job_root(spark: SparkSession, data_dir: str, job: str, root: str | None) -> str:
    """Where a job keeps its output and progress: a fixed folder per job and input, so that the
    next run goes on where the last one stopped."""
    return root or work_path(spark, "live", job, folder_key(data_dir))


def _live(spark: SparkSession, data_dir: str, root: str | None = None) -> wordcloud.LivePaths:
    root = _job_root(spark, data_dir, "word-cloud", root)
    paths = wordcloud.LivePaths(store=f"{root}/store", index=f"{root}/index",
                                quarantine=f"{root}/quarantine", checkpoint=f"{root}/checkpoint")
    base = data_dir.rstrip("/")
    queries = wordcloud.start_live_word_cloud(spark, f"{base}/comment_records.parquet*", paths,
                                              text_kit(spark, data_dir), trigger="availableNow", base_path=base,
                                              spread_to=int(spark.conf.get("spark.sql.shuffle.partitions")))
    wordcloud.run_until_caught_up(queries)
    return paths


def live_topic_word_cloud(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming job: running word counts per topic over the whole comment stream."""
    return wordcloud.live_counts(spark, _live(spark, data_dir, root)).drop("last_batch")


def compacted_live_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintenance job: fold the live word-cloud store to one row per topic and word, with the batch that last changed it."""
    paths = _live(spark, data_dir, root)
    wordcloud.compact_store(spark, paths)
    return wordcloud.live_counts(spark, paths)


def live_topic_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming job: one stable id per topic seen on the comment stream."""
    return wordcloud.topic_index(spark, _live(spark, data_dir, root).index)


def live_word_cloud_lookup(spark: SparkSession, data_dir: str, topic: str = "高温天气") -> DataFrame:
    """A topic's current live word counts, resolved through the topic index."""
    return wordcloud.lookup_topic(spark, _live(spark, data_dir), topic)


def _hourly(spark: SparkSession, data_dir: str, job: str, measure: hourly.Measure, root: str | None) -> DataFrame:
    base = data_dir.rstrip("/")
    stream = wordcloud.comment_stream(spark, f"{base}/comment_records.parquet*", base_path=base)
    root = _job_root(spark, data_dir, job, root)
    hourly.start_hourly(stream, root, measure, trigger="availableNow").awaitTermination()
    return hourly.hourly_totals(spark, root, measure)


def live_hourly_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming job: word counts per topic and hour of sending."""
    return _hourly(spark, data_dir, "hourly-words", hourly.word_measure(text_kit(spark, data_dir)), root)


def live_topic_sentiment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming job: per topic and hour of sending, the comments and the share labelled positive."""
    kit = text_kit(spark, data_dir)
    measure = hourly.sentiment_measure(kit, task_model(spark, data_dir, "sentiment", kit))
    totals = _hourly(spark, data_dir, "hourly-sentiment", measure, root)
    return totals.select("topic", "hour", "comments", (F.col("positives") / F.col("comments")).alias("positive"))


def clean_log_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming job: log messages cut to their payload, one row per bus message."""
    root = _job_root(spark, data_dir, "logs", root)
    base = data_dir.rstrip("/")
    q = feeds.start_clean_logs(spark, f"{base}/feed_records.parquet*", f"{root}/out", f"{root}/checkpoint",
                               base_path=base)
    q.awaitTermination()
    return feeds.cleaned_logs(spark, f"{root}/out")


def stream_batch_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming job: word counts within each micro-batch of the word feed."""
    root = _job_root(spark, data_dir, "words", root)
    base = data_dir.rstrip("/")
    q = feeds.start_batch_word_counts(spark, f"{base}/feed_records.parquet*", f"{root}/out",
                                      f"{root}/checkpoint", trigger="availableNow", base_path=base)
    q.awaitTermination()
    return feeds.batch_word_counts(spark, f"{root}/out")
