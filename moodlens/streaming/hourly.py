"""Counts per topic and hour of sending, kept up to date as comments arrive.

Comments carry no creation time, so the time at which the message bus got them stands for it. Each
micro-batch is counted by itself, and what it adds to each hour goes to the live store under the
batch's number. No hour is held in a running state, so there is none to close: a comment that comes
days late adds to its own hour like any other, and a batch costs the same however long the job has
run. A replayed batch takes the same number and so counts once. ``compact_hourly`` sums up the store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.functions.codes import POSITIVE
from moodlens.operators import classify
from moodlens.operators.parse import parse_comments
from moodlens.plans.text import TextKit
from moodlens.sources.batches import fold_batches, read_batches, write_batches
from moodlens.streaming.wordcloud import with_trigger

HOUR_SECONDS, DAY_SECONDS = 3600, 86_400
REJECTED_SCHEMA = "record_id long, reason string"


@dataclass(frozen=True)
class Measure:
    """What is counted: ``count`` turns comments with their ``hour`` into rows of ``keys`` and ``sums``."""

    count: Callable[[DataFrame], DataFrame]
    keys: dict[str, str]
    sums: tuple[str, ...]

    @property
    def schema(self) -> str:
        """Columns of the store, which has a folder for each day."""
        return ", ".join(f"{name} {kind}" for name, kind in {**self.keys, **dict.fromkeys(self.sums, "long"), "day": "date"}.items())

    def total(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys, "day").agg(*[F.sum(name).alias(name) for name in self.sums]).select(*self.keys, *self.sums, "day")


def word_measure(kit: TextKit) -> Measure:
    """Occurrences of each word, without stop words."""
    def count(comments: DataFrame) -> DataFrame:
        words = kit.filtered(comments).select("topic", "hour", F.explode_outer("tokens").alias("word"))
        return words.where(F.length("word") > 0).groupBy("topic", "hour", "word").agg(F.count("*").alias("number"))

    return Measure(count, {"topic": "string", "hour": "timestamp", "word": "string"}, ("number",))


def sentiment_measure(kit: TextKit, model: PipelineModel) -> Measure:
    """Comments, and those that a trained model labels positive."""
    def count(comments: DataFrame) -> DataFrame:
        labelled = classify.predict(model, kit.filtered(comments))
        return labelled.groupBy("topic", "hour").agg(F.count("*").alias("comments"), F.count_if(F.col("label") == POSITIVE).alias("positives"))

    return Measure(count, {"topic": "string", "hour": "timestamp"}, ("comments", "positives"))


def _start_of(seconds: int) -> F.Column:
    return F.floor(F.unix_seconds("sent_at") / seconds)


def start_hourly(stream: DataFrame, root: str, measure: Measure, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Count a stream of raw comment records; ``root`` keeps the store, the rejected records and the progress."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_comments(batch)
        good = good.withColumn("hour", F.timestamp_seconds(_start_of(HOUR_SECONDS) * HOUR_SECONDS))
        day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / DAY_SECONDS).cast("int"))
        write_batches(bad, f"{root}/rejected", batch_id)
        write_batches(measure.count(good).withColumn("day", day).repartition("day"), f"{root}/store", batch_id, partition_by=["day"])

    return with_trigger(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint"), trigger).start()


def hourly_totals(spark: SparkSession, root: str, measure: Measure) -> DataFrame:
    """The current totals of every hour. A filter on ``day`` reads the folders of these days only."""
    return measure.total(read_batches(spark, f"{root}/store", measure.schema)).drop("day")


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that could not be parsed, with the reason."""
    return read_batches(spark, f"{root}/rejected", REJECTED_SCHEMA)


def compact_hourly(spark: SparkSession, root: str, measure: Measure) -> None:
    """Sum up the batches so far to one row for each key. The live job and readers may run meanwhile."""
    fold_batches(spark, f"{root}/store", measure.schema, measure.total, ["day"])
