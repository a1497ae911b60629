"""Who comments and from where: profiles joined to comments, region tables, demographics.

Comments far outnumber profiles and a few users and topics are hot. Aggregates that only
need counts pre-aggregate comments per (topic, uid) before the profile join, so a user who
comments thousands of times contributes one joined row per topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.codes import MAP_REGIONS, REGION_CODE_LIST, register_sql


def comments_with_users(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the commenter's stored profile; comments by unknown users are dropped."""
    profile = users.select("uid", "gender", "verified", "followers", "location")
    joined = comments.join(profile, "uid", "inner")
    return joined.select("record_id", "topic", "message_id", "uid", "gender", "verified",
                         "followers", "location")


def _commenters_per_topic(comments: DataFrame, users: DataFrame, extra: list | None = None) -> DataFrame:
    """(topic, uid, n[, extra sums]) joined to the profile: one row per topic and user."""
    per_user = comments.groupBy("topic", "uid").agg(F.count("*").alias("n"), *(extra or []))
    profile = users.select("uid", "gender", "verified", "location")
    return per_user.join(profile, "uid", "inner")


def location_counts(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Comments per topic and raw location text, with the location's region code.

    Written in SQL over a temporary view with the registered ``region_code`` function, the
    way analysts query the joined table.
    """
    spark = comments.sparkSession
    view = f"located_comments_{uuid.uuid4().hex[:8]}"
    register_sql(spark, {view: _commenters_per_topic(comments, users)})
    return spark.sql(
        f"SELECT topic, location, CAST(sum(n) AS BIGINT) AS num, region_code(location) AS code "
        f"FROM {view} GROUP BY topic, location")


def location_pivot(counts: DataFrame, combine: str = "max") -> DataFrame:
    """One row per topic with a ``c_<code>`` column per region code, zero-filled.

    ``combine="max"`` keeps the largest raw-location count mapped to a code, the historical
    behaviour of this table; ``"sum"`` adds them up. The code values are given to ``pivot``
    so no extra pass discovers them.
    """
    agg = F.max("num") if combine == "max" else F.sum("num")
    wide = counts.groupBy("topic").pivot("code", REGION_CODE_LIST).agg(agg)
    cols = [F.coalesce(F.col(str(code)), F.lit(0)).cast("bigint").alias(f"c_{code}")
            for code in REGION_CODE_LIST]
    return wide.select("topic", *cols)


def location_map(wide: DataFrame) -> DataFrame:
    """One row per topic and named region (codes 11 to 82): ``topic, region, num``."""
    stack = ", ".join(f"'{name}', c_{code}" for name, code in MAP_REGIONS)
    return wide.selectExpr("topic", f"stack({len(MAP_REGIONS)}, {stack}) as (region, num)")


def commenter_demographics(commenters: DataFrame) -> DataFrame:
    """Per topic: rows, male, female (case-insensitive), verified and unverified text flags."""
    g = F.lower(F.col("gender"))
    v = F.lower(F.col("verified"))
    return commenters.groupBy("topic").agg(
        F.count("*").alias("total"),
        F.count_if(g == "m").alias("male"),
        F.count_if(g == "f").alias("female"),
        F.count_if(v == "true").alias("verified"),
        F.count_if(v == "false").alias("unverified"),
    )


def demographics_from_comments(comments: DataFrame, users: DataFrame) -> DataFrame:
    """The demographics table computed from comments joined to stored profiles."""
    joined = _commenters_per_topic(comments, users)
    g = F.lower(F.col("gender"))
    n = F.col("n")
    return joined.groupBy("topic").agg(
        F.sum(n).alias("total"),
        F.sum(F.when(g == "m", n).otherwise(0)).alias("male"),
        F.sum(F.when(g == "f", n).otherwise(0)).alias("female"),
        F.sum(F.when(F.col("verified"), n).otherwise(0)).alias("verified"),
        F.sum(F.when(~F.col("verified"), n).otherwise(0)).alias("unverified"),
    ).select("topic", *[F.col(c).cast("bigint").alias(c) for c in
                        ("total", "male", "female", "verified", "unverified")])


def demographic_shares(demo: DataFrame) -> DataFrame:
    """Percent shares within male + female and within verified + unverified."""
    def pct(part: str, a: str, b: str):
        base = F.col(a) + F.col(b)
        return F.when(base > 0, F.lit(100.0) * F.col(part) / base)

    return demo.select(
        "topic",
        pct("male", "male", "female").alias("male_pct"),
        pct("female", "male", "female").alias("female_pct"),
        pct("verified", "verified", "unverified").alias("verified_pct"),
        pct("unverified", "verified", "unverified").alias("unverified_pct"),
    )


def influential_comments(joined: DataFrame, min_followers: int = 100000) -> DataFrame:
    """Comments by users with strictly more than ``min_followers`` followers."""
    return joined.where(F.col("followers") > F.lit(min_followers)).select(
        "record_id", "topic", "message_id", "uid", "followers")
