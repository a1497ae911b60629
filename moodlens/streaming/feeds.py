"""Message-bus feeds: application-log cleaning and per-batch word counts.

Feed rows are ``(topic, partition, offset, sent_at, key, value)``; ``(topic, partition,
offset)`` names a message, and a redelivered message is an identical copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.functions.fields import trim_control
from moodlens.sources.batches import current_pieces, fold_batches, read_batches, write_batches
from moodlens.streaming.wordcloud import with_trigger

FEED_SCHEMA = "topic STRING, partition INT, offset BIGINT, sent_at TIMESTAMP, key BINARY, value BINARY"
LOG_SCHEMA = "partition int, offset long, key string, value string"
COUNT_SCHEMA = "batch_id long, word string, count long"
SEEN_SCHEMA = "partition int, block long, first_offset long, last_offset long"
# Offsets in a block, and how many folders of intervals a batch may have to read.
BLOCK_OFFSETS, MOST_PIECES = 1_000_000, 20
LOG_MARKER = ">>>"
LOG_KEY = "logProcessor"


def feed_stream(spark: SparkSession, source: str, topic: str, fmt: str = "parquet",
                options: dict | None = None, base_path: str | None = None) -> DataFrame:
    """One bus topic as a stream.

    ``fmt="kafka"`` subscribes to a broker (``options`` carry ``kafka.bootstrap.servers``;
    reading starts from the earliest offset when no progress is stored); otherwise Parquet
    dumps of the bus under ``source`` are read.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(FEED_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source).where(F.col("topic") == F.lit(topic))


def log_payload(text: Column) -> Column:
    """The second '>>>'-separated segment, trimmed (empty if nothing follows); text without
    a marker is kept unchanged."""
    return F.when(text.contains(LOG_MARKER),
                  trim_control(F.split_part(text, F.lit(LOG_MARKER), F.lit(2)))).otherwise(text)


def clean_logs(messages: DataFrame) -> DataFrame:
    """Log messages cut to their payload, keyed ``logProcessor``."""
    return messages.select("partition", "offset", F.lit(LOG_KEY).alias("key"),
                           log_payload(F.col("value").cast("string")).alias("value"))


def merge_offsets(intervals: DataFrame) -> DataFrame:
    """``partition, block, first_offset, last_offset``, with intervals that overlap or touch made one."""
    order = Window.partitionBy("partition", "block").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = intervals.withColumn("_new", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    runs = opens.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("partition", "block", "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_run")


def new_messages(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's messages that no earlier batch had, each once.

    The table ``seen`` keeps the offsets that have come as intervals. These are cut into blocks, so that they
    meet the messages by an equal key. There are a few for every million messages, so a batch costs the same
    however many came before. A batch that runs again looks at earlier ones only, and finds the same.
    """
    spark = batch.sparkSession
    messages = batch.dropDuplicates(["partition", "offset"]).withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS))
    pieces = current_pieces(spark, seen, before=batch_id)
    if len(pieces) > MOST_PIECES:
        fold_batches(spark, seen, SEEN_SCHEMA, merge_offsets, pieces=pieces)
        pieces = current_pieces(spark, seen, before=batch_id)
    write_batches(merge_offsets(messages.select("partition", "block", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))),
                  seen, batch_id)
    earlier = read_batches(spark, seen, SEEN_SCHEMA, pieces).alias("e")
    known = ((F.col("m.partition") == F.col("e.partition")) & (F.col("m.block") == F.col("e.block"))
             & F.col("m.offset").between(F.col("e.first_offset"), F.col("e.last_offset")))
    return messages.alias("m").join(earlier, known, "left_anti").drop("block")


def _feed(spark: SparkSession, source: str | DataFrame, topic: str, base_path: str | None) -> DataFrame:
    return source if isinstance(source, DataFrame) else feed_stream(spark, source, topic, base_path=base_path)


def start_clean_logs(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                     trigger: str | None = "availableNow", sink: str = "parquet",
                     sink_options: dict | None = None, base_path: str | None = None) -> StreamingQuery:
    """Stream cleaned log messages to a table, read with ``cleaned_logs`` (or a Kafka topic with ``sink="kafka"``).

    ``source`` is a path of Parquet files or any stream of feed rows. In the table every message
    stands once, however late it is delivered again. A Kafka topic gets each message as often as it came.
    """
    stream = _feed(spark, source, "app_log", base_path)
    if sink == "kafka":
        writer = clean_logs(stream).select("key", "value").writeStream.format("kafka")
        for k, v in (sink_options or {}).items():
            writer = writer.option(k, v)
    else:
        writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write_batches(
            clean_logs(new_messages(batch, batch_id, f"{output}-messages")), output, batch_id))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def cleaned_logs(spark: SparkSession, output: str) -> DataFrame:
    """The log messages written so far."""
    return read_batches(spark, output, LOG_SCHEMA)


def _count_batch(output: str):
    """Count each batch's new messages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_messages(batch, batch_id, f"{output}-messages")
        words = fresh.select(F.explode(F.split(F.col("value").cast("string"), " ", -1)).alias("word"))
        counts = words.where(F.length("word") > 0).groupBy("word").agg(F.count("*").alias("count"))
        write_batches(counts.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "count"), output, batch_id)
    return write


def start_batch_word_counts(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                            trigger: str | None = "2 seconds", base_path: str | None = None) -> StreamingQuery:
    """Count space-separated words within each micro-batch of the word feed; a redelivered message counts once."""
    stream = _feed(spark, source, "word_feed", base_path)
    writer = stream.writeStream.foreachBatch(_count_batch(output)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def batch_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per-batch word counts written so far."""
    return read_batches(spark, output, COUNT_SCHEMA)
