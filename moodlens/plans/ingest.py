"""Daily ingest of crawled posts into a post store that grows from load to load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.operators.parse import POST_LAYOUT, parse_records
from moodlens.operators.reports import lookup_by_key
from moodlens.operators.store import latest_per_key, post_store
from moodlens.session import folder_key, work_path
from moodlens.sources.inputs import input_table
from moodlens.sources.ranges import RANGE_ROWS, merge_ranges, read_ranges, touched_ranges
from moodlens.sources.storage import complete_versions, mark_complete, new_version, stored

DAY_SECONDS = 86_400
STORE_SCHEMA = ("message_id string, record_id long, topic string, create_time string, user_name string, message_url string, "
                "text string, reposts long, n_comments long, likes long")


def day_start(day: date) -> F.Column:
    """The first moment of a UTC day, as a constant that Parquet scans can filter on."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * DAY_SECONDS))


def _store_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "ingest", "post-ranges", folder_key(data_dir))


def load_log(parsed: DataFrame, store: DataFrame) -> DataFrame:
    """What each day of ``parsed`` adds to ``store`` and changes in it, if days are loaded in order.

    Records are first folded to one row per post and day, so a post that is crawled all the time
    has no more rows than days.
    """
    outcomes = parsed.groupBy("day").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                                         F.count("reason").alias("rejected"))
    posts = parsed.where("reason is null").groupBy("message_id", "day").agg(F.max("record_id").alias("newest"))
    earlier_days = Window.partitionBy("message_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    posts = posts.join(store.select("message_id", F.col("record_id").alias("stored")), "message_id", "left")
    before = F.greatest(F.max("newest").over(earlier_days), "stored")
    changes = posts.withColumn("before", before).groupBy(F.col("day").alias("_day")).agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("new_posts"),
        F.count(F.when(F.col("newest") > F.col("before"), 1)).alias("updated_posts"))
    return outcomes.join(changes, F.col("day").eqNullSafe(F.col("_day")), "left").select(
        "day", "accepted", "rejected", F.coalesce("new_posts", F.lit(0)).alias("new_posts"),
        F.coalesce("updated_posts", F.lit(0)).alias("updated_posts"))


def incremental_post_load(spark: SparkSession, data_dir: str, until: date | None = None,
                          root: str | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Job: merge the days that are not loaded yet into the post store, and return the log of all days.

    A day is the UTC date of the crawl. Only records of days after the last loaded one are read,
    so run it once a day is over; ``until`` names the last day to load. Records without a crawl
    time go with the first load. The store is cut into ranges of the post id, and a load rewrites
    only those that get new records. It writes their ``posts``, the list of all ``ranges``, the ``log``
    and its ``rejected`` records into a new version of ``root``, which readers see once all are whole.
    """
    root = root or _store_root(spark, data_dir)
    versions = complete_versions(spark, root)
    current = f"{root}/{versions[-1]}" if versions else None
    log = spark.read.parquet(f"{current}/log") if current else None
    ranges = spark.read.parquet(f"{current}/ranges").collect() if current else []

    records = input_table(spark, data_dir, "post_records")
    last = log.agg(F.max("day")).first()[0] if current else None
    if current:
        unread = F.col("fetched_at") >= day_start(last) + F.expr("interval 1 day") if last else F.col("fetched_at").isNotNull()
        records = records.where(unread)
    if until:
        records = records.where(F.col("fetched_at").isNull() | (F.col("fetched_at") < day_start(until) + F.expr("interval 1 day")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / DAY_SECONDS).cast("int"))
    parsed = stored(parse_records(records, POST_LAYOUT, keep=("record_id", "fetched_at")).withColumn("day", day), "new-posts")
    if current and parsed.isEmpty():
        return log

    accepted = stored(post_store(parsed.where("reason is null")), "changed-posts")
    touched = read_ranges(spark, touched_ranges(accepted, "message_id", ranges), accepted.schema)
    new_log = load_log(parsed, touched)
    version = f"{root}/{new_version()}"
    merge_ranges(accepted, "message_id", ranges, f"{version}/posts", lambda rows: latest_per_key(rows, ["message_id"]),
                 range_rows).coalesce(1).write.parquet(f"{version}/ranges")
    parsed.where("reason is not null").select("day", "record_id", "reason").write.parquet(f"{version}/rejected")
    (new_log if log is None else log.unionByName(new_log)).coalesce(1).write.parquet(f"{version}/log")
    mark_complete(spark, version)
    return spark.read.parquet(f"{version}/log")


def ingested_posts(spark: SparkSession, data_dir: str, message_ids: list[str] | None = None,
                   root: str | None = None) -> DataFrame | None:
    """The post store as the last daily load left it; None before the first load.

    With ``message_ids``, only those posts, from the files of their ranges alone.
    """
    root = root or _store_root(spark, data_dir)
    versions = complete_versions(spark, root)
    if not versions:
        return None
    ranges = spark.read.parquet(f"{root}/{versions[-1]}/ranges").collect()
    posts = read_ranges(spark, ranges, STORE_SCHEMA, message_ids)
    return posts if message_ids is None else lookup_by_key(posts, "message_id", message_ids)
