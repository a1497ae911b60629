"""The live word cloud: running word counts per topic from the comment stream.

Two streaming queries read the same source, each with its own checkpoint:

- ``counts``: parse, segment and filter each comment, then a streaming
  ``groupBy(topic, word).count()`` in update mode. Each micro-batch carries the absolute
  totals of the words it changed; ``foreachBatch`` adds them to the live store under the batch's
  number. A replayed batch takes the same number, so readers see it once. ``compact_store`` folds
  the batches to one row per word while the job runs on.
- ``index``: every topic seen gets an id once (``md5`` of the topic, so a replayed batch
  produces the same id); rejected records go to a quarantine table.

Running counts live in Spark's state store under the checkpoint, so a restarted job resumes
where it stopped and counts nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.functions import segment as sg
from moodlens.operators.parse import COMMENT_LAYOUT, parse_records
from moodlens.plans.text import TextKit
from moodlens.sources.batches import fold_batches, read_batches, write_batches

COMMENT_RECORD_SCHEMA = "record_id BIGINT, sent_at TIMESTAMP, value BINARY"


@dataclass(frozen=True)
class LivePaths:
    """Where the live job keeps its tables and progress."""

    store: str
    index: str
    quarantine: str
    checkpoint: str


def comment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   base_path: str | None = None, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Raw comment records as a stream.

    By default from Parquet files under ``source`` (a folder or a glob; give ``base_path``
    when the glob names files directly). With ``fmt="kafka"``, ``source`` is the topic and
    ``options`` carry ``kafka.bootstrap.servers``; reading starts from the earliest offset
    when no progress is stored, and the offset becomes the record id.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(F.col("offset").alias("record_id"), F.col("timestamp").alias("sent_at"),
                                    F.col("value"))
    reader = spark.readStream.schema(COMMENT_RECORD_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session
    already names a provider: running counts grow with topics × vocabulary."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def with_trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


# The live store is partitioned by a hash bucket of the topic, so a lookup of one topic
# reads one folder.
TOPIC_BUCKETS = 64
STORE_SCHEMA = "batch_id long, topic string, word string, number long, bucket int"


def topic_bucket(topic) -> F.Column:
    return F.pmod(F.xxhash64(topic), F.lit(TOPIC_BUCKETS)).cast("int")


def _append_counts(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "topic", "word",
                            F.col("count").cast("bigint").alias("number"),
                            topic_bucket(F.col("topic")).alias("bucket"))
        # One writer per bucket: a batch adds at most one file to each bucket folder.
        write_batches(rows.repartition(TOPIC_BUCKETS, "bucket"), store, batch_id, partition_by=["bucket"])
    return write


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _index_topics(index: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where(F.col("reason").isNotNull()).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "record_id", "reason").write.mode(
            "append").parquet(quarantine)
        topics = batch.where(F.col("reason").isNull()).select("topic").distinct()
        if table_exists(spark, index):
            topics = topics.join(spark.read.parquet(index).select("topic"), "topic", "left_anti")
        topics.select("topic", F.md5(F.encode("topic", "UTF-8")).alias("topic_id")).write.mode(
            "append").parquet(index)
    return write


def start_live_word_cloud(spark: SparkSession, source: str | DataFrame, paths: LivePaths, kit: TextKit,
                          trigger: str | None = "5 seconds",
                          max_files_per_trigger: int | None = None,
                          base_path: str | None = None, spread_to: int | None = None) -> list[StreamingQuery]:
    """Start the counting and indexing queries; returns both handles.

    ``source`` is a path of Parquet files, or any stream of raw comment records, such as one that
    ``comment_stream`` reads from Kafka. ``spread_to`` deals each batch into so many partitions
    before segmentation, for sources that have few.
    """
    use_rocksdb_state(spark)
    stream = source if isinstance(source, DataFrame) else comment_stream(spark, source, max_files_per_trigger, base_path)
    parsed = parse_records(stream, COMMENT_LAYOUT)
    good = parsed.where(F.col("reason").isNull()).select("topic", "text")
    if spread_to:
        good = good.repartition(spread_to)
    tokens = sg.remove_stop_tokens(kit.segmenter.tokens(F.col("text")), kit.stops)
    words = good.select("topic", F.explode_outer(tokens).alias("word")).where(F.length("word") > 0)
    counts = words.groupBy("topic", "word").count()
    counting = with_trigger(
        counts.writeStream.outputMode("update").foreachBatch(_append_counts(paths.store))
        .option("checkpointLocation", f"{paths.checkpoint}/counts"), trigger).start()
    indexing = with_trigger(
        parsed.select("record_id", "topic", "reason").writeStream.foreachBatch(
            _index_topics(paths.index, paths.quarantine))
        .option("checkpointLocation", f"{paths.checkpoint}/index"), trigger).start()
    return [counting, indexing]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish (or process what is there and stop)."""
    for q in queries:
        q.awaitTermination()


def topic_index(spark: SparkSession, index: str) -> DataFrame:
    """One row per indexed topic with its id."""
    return spark.read.parquet(index).select("topic", "topic_id").distinct()


def latest_totals(store: DataFrame) -> DataFrame:
    """One row per topic and word: its latest total, and the batch that set it."""
    latest = store.groupBy("bucket", "topic", "word").agg(F.max("batch_id").alias("batch_id"), F.max_by("number", "batch_id").alias("number"))
    return latest.select("batch_id", "topic", "word", "number", "bucket")


def live_counts(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """The current total of every (topic, word), and the latest batch with an occurrence."""
    latest = latest_totals(read_batches(spark, paths.store, STORE_SCHEMA))
    return latest.join(topic_index(spark, paths.index), "topic", "left").select(
        "topic_id", "topic", "word", "number", F.col("batch_id").alias("last_batch"))


def lookup_topic(spark: SparkSession, paths: LivePaths, topic: str) -> DataFrame:
    """Resolve a topic to its id and return its live word counts; nothing if unknown."""
    ids = topic_index(spark, paths.index).where(F.col("topic") == F.lit(topic)).select("topic_id")
    latest = latest_totals(read_batches(spark, paths.store, STORE_SCHEMA).where(
        (F.col("bucket") == topic_bucket(F.lit(topic))) & (F.col("topic") == F.lit(topic))))
    with_id = latest.select(F.md5(F.encode("topic", "UTF-8")).alias("topic_id"), "word", "number")
    return with_id.join(F.broadcast(ids), "topic_id", "left_semi").select("word", "number")


def compact_store(spark: SparkSession, paths: LivePaths) -> None:
    """Fold the batches so far to one row per topic and word. The live job and lookups may run meanwhile."""
    fold_batches(spark, paths.store, STORE_SCHEMA, latest_totals, ["bucket"])
