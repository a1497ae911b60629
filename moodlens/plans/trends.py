"""What is changing: topics that take off, posts that go viral, shifts of opinion, and who drives them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.codes import NEGATIVE, POSITIVE, post_day, region_code
from moodlens.operators import parse, ranking, store, words
from moodlens.plans import inputs
from moodlens.plans.sentiment import labelled_comments
from moodlens.plans.text import comment_tokens
from moodlens.session import work_path
from moodlens.sources.inputs import input_table
from moodlens.sources.storage import replace_table, stored

# A topic is a risk unless more than this share of its comments is positive.
SAFE_POSITIVE_SHARE = 0.6


def _utc_day_number(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")


def topic_volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day of arrival: comment records, their daily mean over the seven days before, and the ratio.

    Days without comments count as 0 in the mean and have no row. The ratio is null where the mean is 0.
    """
    counts = inputs.comments(spark, data_dir).groupBy("topic", _utc_day_number(F.col("sent_at")).alias("_day")).agg(
        F.count("*").alias("comments"))
    week = Window.partitionBy("topic").orderBy("_day").rangeBetween(-7, -1)
    baseline = F.coalesce(F.sum("comments").over(week), F.lit(0)) / 7
    return counts.withColumn("baseline", baseline).select(
        "topic", F.date_from_unix_date("_day").alias("day"), "comments", "baseline",
        F.when(F.col("baseline") > 0, F.col("comments") / F.col("baseline")).alias("surge"))


def post_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each later crawl of a post: what its counts gained since the crawl before, in total and per hour.

    Crawls are compared within a day, and the first of a day with the last of the post's day before,
    so a post that is crawled all the time is split by day.
    """
    counts = ["reposts", "n_comments", "likes"]
    parsed = parse.parse_records(input_table(spark, data_dir, "post_records"), parse.POST_LAYOUT,
                                 keep=("record_id", "fetched_at"))
    crawl = F.struct("fetched_at", "record_id", *counts)
    crawls = parsed.where("reason is null").select("message_id", _utc_day_number(F.col("fetched_at")).alias("_day"),
                                                   crawl.alias("this"))
    by_day = Window.partitionBy("message_id").orderBy("_day")
    days = crawls.groupBy("message_id", "_day").agg(F.max("this").alias("_last")).select(
        "message_id", "_day", F.lag("_last").over(by_day).alias("_day_before"))
    in_day = Window.partitionBy("message_id", "_day").orderBy("this")
    pairs = crawls.withColumn("_earlier", F.lag("this").over(in_day)).join(days, ["message_id", "_day"]).withColumn(
        "last", F.coalesce("_earlier", "_day_before")).where("last is not null")

    def gain(count: str) -> Column:
        return (F.col(f"this.{count}").cast("decimal(20,0)") - F.col(f"last.{count}").cast("decimal(20,0)")).cast("decimal(20,0)")

    hours = (F.unix_micros("this.fetched_at") - F.unix_micros("last.fetched_at")) / F.lit(3_600_000_000)
    grown = pairs.select(F.col("this.record_id").alias("record_id"), "message_id",
                         F.col("last.record_id").alias("previous_record_id"), hours.alias("hours"),
                         gain("reposts").alias("new_reposts"), gain("n_comments").alias("new_comments"),
                         gain("likes").alias("new_likes"))
    total = (F.col("new_reposts") + F.col("new_comments") + F.col("new_likes")).cast("double")
    return grown.withColumn("per_hour", F.when(F.col("hours") > 0, total / F.col("hours")))


def poster_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author of stored posts: posts, topics, summed engagement, and the followers and verification of the profile."""
    layout = replace(parse.POST_LAYOUT, strings=(*parse.POST_LAYOUT.strings, ("uid", 2)),
                     order=(*parse.POST_LAYOUT.order, "uid"))
    parsed = parse.parse_records(input_table(spark, data_dir, "post_records"), layout)
    fields = parsed.where("reason is null").select("message_id", "record_id", "uid", "topic", "reposts", "n_comments", "likes")
    authors = store.latest_per_key(fields, ["message_id"]).groupBy("uid").agg(
        F.count("*").alias("posts"), F.count_distinct("topic").alias("topics"),
        *[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("reposts", "n_comments", "likes")])
    return authors.join(inputs.user_store(spark, data_dir).select("uid", "followers", "verified"), "uid", "left")


def topic_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per topic, the ``n`` words that set its comments apart from all comments.

    A word weighs its count in the topic times the logarithm of how much more frequent it is there
    than overall. Ties go to the word that is first by code point.
    """
    counts = stored(words.topic_word_counts(comment_tokens(spark, data_dir), min_count=1), "topic-words")
    topics = counts.groupBy("topic").agg(F.sum("number").alias("in_topic"))
    overall = counts.groupBy("word").agg(F.sum("number").alias("of_word"))
    total = counts.agg(F.sum("number")).first()[0] or 0
    ratio = (F.col("number") / F.col("in_topic")) / (F.col("of_word") / F.lit(total))
    weighed = counts.join(topics, "topic").join(overall, "word").withColumn("weight", F.round(F.col("number") * F.log(ratio), 6))
    top = ranking.top_per_group(weighed, "topic", [F.col("weight").desc(), F.col("word").asc()], n)
    return top.select("topic", "rank", "word", "number", "weight")


def topic_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per topic, its comments, the share labelled negative, whether it is a risk, and the share of topics that are."""
    labelled = labelled_comments(spark, data_dir)
    topics = labelled.groupBy("topic").agg(F.count("*").alias("comments"), F.count_if(F.col("label") == NEGATIVE).alias("negative"))
    positive = (F.col("comments") - F.col("negative")) / F.col("comments")
    topics = stored(topics.select("topic", "comments", "negative", (F.col("negative") / F.col("comments")).alias("negative_share"),
                                  (positive <= SAFE_POSITIVE_SHARE).alias("risk")), "topic-risks")
    share = topics.agg(F.avg(F.col("risk").cast("int"))).first()[0]
    return replace_table(topics.withColumn("risk_topic_share", F.lit(share).cast("double")), work_path(spark, "results", "topic_risk"))


def topic_sentiment_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, day of the commented post and commenter region code: comment records and the share labelled positive.

    Comments without a stored profile are left out; those on posts without a known day have a null
    day. Labels are counted per post and user, then per post and region, before each join.
    """
    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("comments").alias("comments"), F.sum("liked").alias("liked"))

    labelled = labelled_comments(spark, data_dir).select(
        "topic", "message_id", "uid", F.lit(1).alias("comments"), (F.col("label") == POSITIVE).cast("int").alias("liked"))
    users = inputs.user_store(spark, data_dir).select("uid", region_code(F.col("location")).alias("code"))
    posts = inputs.post_store(spark, data_dir).select("message_id", post_day(F.col("create_time")).alias("day"))
    by_region = counted(counted(labelled, "topic", "message_id", "uid").join(users, "uid"), "topic", "message_id", "code")
    trend = counted(by_region.join(posts, "message_id", "left"), "topic", "day", "code")
    return trend.select("topic", "day", "code", "comments", (F.col("liked") / F.col("comments")).alias("positive"))
