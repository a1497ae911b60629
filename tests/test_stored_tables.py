"""Tables that are stored once and read, live jobs that go on where they stopped, and joins with very common keys."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from moodlens.operators import classify, ranking, words
from moodlens.plans import inputs, live, queries
from moodlens.sources import storage


@pytest.fixture()
def folder(small_dir):
    """A copy of the smallest tables that a test may add files to."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("comment_records", "feed_records", "post_records", "lexicon", "stop_words"):
        os.mkdir(f"{root}/{name}.parquet")
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{root}/{name}.parquet/a.parquet")
    return root


def test_a_store_is_written_once_per_state_of_its_files(spark, folder):
    first = inputs.post_store(spark, folder)
    assert inputs.post_store(spark, folder).inputFiles() == first.inputFiles()
    shutil.copyfile(f"{folder}/post_records.parquet/a.parquet", f"{folder}/post_records.parquet/b.parquet")
    again = inputs.post_store(spark, folder)
    assert again.inputFiles() != first.inputFiles() and again.count() == first.count()


def test_the_word_cloud_goes_on_with_new_files_only(spark, folder):
    before = {(r["topic"], r["word"]): r["number"] for r in live.live_topic_word_cloud(spark, folder).collect()}
    shutil.copyfile(f"{folder}/comment_records.parquet/a.parquet", f"{folder}/comment_records.parquet/b.parquet")
    after = {(r["topic"], r["word"]): r["number"] for r in live.live_topic_word_cloud(spark, folder).collect()}
    assert before and after == {key: 2 * n for key, n in before.items()}


def test_redelivered_messages_count_once(spark, folder):
    logs = live.clean_log_stream(spark, folder).count()
    total = live.stream_batch_word_counts(spark, folder).agg(F.sum("count")).first()[0]
    shutil.copyfile(f"{folder}/feed_records.parquet/a.parquet", f"{folder}/feed_records.parquet/b.parquet")
    assert live.clean_log_stream(spark, folder).count() == logs
    assert live.stream_batch_word_counts(spark, folder).agg(F.sum("count")).first()[0] == total
    feed = spark.read.parquet(f"{folder}/feed_records.parquet/a.parquet").where("topic = 'word_feed'")
    texts = {(r["partition"], r["offset"]): bytes(r["value"]).decode() for r in feed.collect()}
    assert total == sum(len([w for w in t.split(" ") if w]) for t in texts.values())


def test_an_interrupted_model_save_is_passed_over(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    docs = spark.createDataFrame([(["a"], "x"), (["b"], "y")], "tokens array<string>, label string")
    model = classify.train_classifier(docs, ["x", "y"])
    model.stages[0].write().save(f"{path}/v=0")  # the parts of a save without its mark
    classify.train_or_load(spark, path, lambda: model)
    classify._LOADED.clear()
    loaded = classify.train_or_load(spark, path, lambda: pytest.fail("trained again"))
    assert [r["label"] for r in classify.predict(loaded, docs.drop("label")).collect()] == ["x", "y"]
    assert len(storage.complete_versions(spark, path)) == 1


def test_extreme_counts_scale(spark):
    rows = spark.createDataFrame([(-2 ** 63,), (0,), (2 ** 63 - 1,)], "n long")
    assert [r["scaled_n"] for r in ranking.minmax_scale(rows, ["n"]).orderBy("n").collect()] == pytest.approx([0, 0.5, 1])


def test_a_very_common_word_is_split(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            # Small rows in many tasks, as a large table has them.
            "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.files.openCostInBytes": "32k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        docs = spark.range(40000).select("id", F.array(F.lit("the"), F.concat(F.lit("w"), F.col("id") % 50)).alias("tokens"))
        weights = words.tf_idf(docs.repartition(8), "id")[0]
        weights.collect()
        assert "skew=true" in weights._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_each_file_of_a_keyed_store_holds_a_range_of_the_key(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{small_dir}/user_records.parquet", folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, though the table is small
    try:
        users = inputs.user_store(spark, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = users.groupBy(F.input_file_name()).agg(F.min("uid").alias("least"), F.max("uid").alias("most")).orderBy("least").collect()
    assert len(ranges) > 3 and all(a["most"] < b["least"] for a, b in zip(ranges, ranges[1:]))
    found = queries.user_lookup(spark, folder, (ranges[1]["least"], ranges[1]["least"], "no such uid"))
    assert [r["uid"] for r in found.collect()] == [ranges[1]["least"]]
    assert "In(uid" in found._jdf.queryExecution().toString()
