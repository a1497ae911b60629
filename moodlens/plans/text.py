"""Segmented, stop-filtered token tables over the comment, post and corpus inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import segment as sg
from moodlens.plans import inputs
from moodlens.sources.storage import files_key


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before a Python stage when the input has fewer
    partitions than the session's parallelism (small inputs stored as one or two row
    groups). Inputs that already have enough partitions are left as they are, so large
    inputs gain no shuffle."""
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


@dataclass
class TextKit:
    """The lexicon and stop list of a data folder, loaded once and shipped to executors."""

    segmenter: sg.Segmenter
    stops: list

    def tokens(self, df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
        return spread(df).withColumn(out, self.segmenter.tokens(F.col(text)))

    def filtered(self, df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
        return spread(df).withColumn(out, sg.remove_stop_tokens(self.segmenter.tokens(F.col(text)), self.stops))

    def content(self, df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
        filtered = sg.remove_stop_tokens(self.segmenter.tokens(F.col(text)), self.stops)
        return spread(df).withColumn(out, sg.keep_content_tokens(filtered, self.segmenter.function_words))

    def cleaned(self, df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
        return spread(df).withColumn(out, sg.drop_punctuation_tokens(self.segmenter.clean_tokens(F.col(text))))


_KITS: dict = {}


def text_kit(spark: SparkSession, data_dir: str) -> TextKit:
    """The lexicon and stop list of a data folder; loaded again only when their files change."""
    files = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("lexicon", "stop_words")]
    key = (spark.sparkContext.applicationId, files_key(spark, *files))
    kit = _KITS.get(key)
    if kit is None:
        segmenter = sg.make_segmenter(spark, inputs.lexicon(spark, data_dir))
        stops = sg.stop_word_set(inputs.stop_words(spark, data_dir))
        kit = _KITS[key] = TextKit(segmenter, stops)
    return kit


def comment_tokens(spark: SparkSession, data_dir: str, kit: TextKit | None = None) -> DataFrame:
    """Every accepted comment record with its stop-filtered tokens."""
    kit = kit or text_kit(spark, data_dir)
    return kit.filtered(inputs.comments(spark, data_dir))


def post_tokens(spark: SparkSession, data_dir: str, kit: TextKit | None = None, tolerant: bool = False) -> DataFrame:
    """Every stored post with its stop-filtered tokens."""
    kit = kit or text_kit(spark, data_dir)
    store = inputs.tolerant_post_store(spark, data_dir) if tolerant else inputs.post_store(spark, data_dir)
    return kit.filtered(store)


def corpus_tokens(spark: SparkSession, data_dir: str, task: str, kit: TextKit | None = None) -> DataFrame:
    """Labelled documents of one task with stop-filtered tokens."""
    kit = kit or text_kit(spark, data_dir)
    docs = inputs.corpus(spark, data_dir).where(F.col("task") == F.lit(task))
    return kit.filtered(docs)
