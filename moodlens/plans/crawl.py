"""Load the crawler's own files into the stores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.fields import trim_control
from moodlens.operators import parse, store
from moodlens.sources import reference
from moodlens.sources.inputs import read_lines, read_sequence_lines
from moodlens.sources.storage import replace_table, stored


@dataclass(frozen=True)
class CrawlFiles:
    """Folders of SequenceFiles (posts, comments, users), of text lines (commenters) and of CSV reports (orders)."""

    posts: str
    comments: str
    users: str
    commenters: str
    orders: str


def typed_orders(lines: DataFrame) -> DataFrame:
    """Order report lines as a table: blank lines and all headers left out, amounts as numbers, times as timestamps.

    ``lines`` have ``line_no`` and ``line``; the first one names the columns. A value that is no number
    or no time becomes null.
    """
    header = reference.report_header(lines)
    if not header:
        return lines.sparkSession.createDataFrame([], "line_no long")
    clean = lines.withColumn("line", F.regexp_replace("line", "^\ufeff|\r$", "")).where(F.length(trim_control(F.col("line"))) > 0)
    orders = reference.order_report(clean, header)
    kinds = {"总金额": "decimal(18,2)", "下单时间": "timestamp"}
    return orders.select(*[F.col(c).try_cast(kinds[c]).alias(c) if c in kinds else c for c in orders.columns])


def load_crawl_files(spark: SparkSession, files: CrawlFiles, root: str) -> DataFrame:
    """Ingest job: replace the tables below ``root`` by what the files hold; returns each source's yield.

    ``source, records, accepted, stored``: records read, those that can be parsed, and rows kept. Posts,
    comments and users are kept once per key, the latest record of each. Records that cannot be parsed go
    to ``rejected`` with their reason. Each file is read once.
    """
    sources = {
        "posts": (read_sequence_lines(spark, files.posts), parse.parse_posts, store.post_store),
        "comments": (read_sequence_lines(spark, files.comments).withColumn("sent_at", F.lit(None).cast("timestamp")),
                     parse.parse_comments, store.comment_store),
        "users": (read_sequence_lines(spark, files.users), parse.parse_users, store.user_store),
        "commenters": (read_lines(spark, files.commenters), parse.parse_topic_commenters, lambda rows: rows),
    }
    report = []
    for name, (raw, parse_source, keep) in sources.items():
        records = stored(raw, f"crawled-{name}")
        good, bad = parse_source(records)
        rejected = replace_table(bad, f"{root}/rejected/{name}").count()
        total = records.count()
        report.append((name, total, total - rejected, replace_table(keep(good), f"{root}/{name}").count()))
    lines = stored(read_lines(spark, files.orders).select(F.col("record_id").alias("line_no"), F.col("value").cast("string").alias("line")), "crawled-orders")
    report.append(("orders", *[replace_table(typed_orders(lines), f"{root}/orders").count()] * 3))
    return spark.createDataFrame(report, "source string, records long, accepted long, stored long")
