"""Turn raw tab-separated records into typed rows, with a side output of rejected records.

Every parser is a single projection over the raw table (no shuffle). Each record gets the
first failing rule as ``reason`` in the order ``bad_utf8``, ``too_few_fields``,
``bad_number``, ``bad_flag``; accepted rows have no reason. ``split`` returns the accepted
rows and the rejected ``(record_id, reason)`` rows from the same expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions import fields as fx

REASONS = ("bad_utf8", "too_few_fields", "bad_number", "bad_flag")


@dataclass(frozen=True)
class RecordLayout:
    """Where the typed columns sit in a record and how they are checked."""

    min_fields: int
    strings: tuple[tuple[str, int], ...]
    numbers: tuple[tuple[str, int], ...] = ()
    flags: tuple[tuple[str, int], ...] = ()
    order: tuple[str, ...] = ()


# Post record: 0 topic, 1 message_id, 6 create_time, 8 user_name, 9 message_url, 10 text,
# 11 reposts, 12 comments count, 13 likes; at least 14 fields.
POST_LAYOUT = RecordLayout(
    min_fields=14,
    strings=(("topic", 0), ("message_id", 1), ("create_time", 6), ("user_name", 8),
             ("message_url", 9), ("text", 10)),
    numbers=(("reposts", 11), ("n_comments", 12), ("likes", 13)),
    order=("topic", "message_id", "create_time", "user_name", "message_url", "text",
           "reposts", "n_comments", "likes"),
)

# Comment record: topic, message_id, text, uid.
COMMENT_LAYOUT = RecordLayout(
    min_fields=4,
    strings=(("topic", 0), ("message_id", 1), ("text", 2), ("uid", 3)),
    order=("topic", "message_id", "text", "uid"),
)

# Profile record: uid, name, bio, following, followers, gender, verified, verified_reason,
# user_url, location.
USER_LAYOUT = RecordLayout(
    min_fields=10,
    strings=(("uid", 0), ("name", 1), ("bio", 2), ("gender", 5), ("verified_reason", 7),
             ("user_url", 8), ("location", 9)),
    numbers=(("following", 3), ("followers", 4)),
    flags=(("verified", 6),),
    order=("uid", "name", "bio", "following", "followers", "gender", "verified",
           "verified_reason", "user_url", "location"),
)

# Topic commenter record: the topic, then the ten profile fields; gender and verified are
# kept as text.
COMMENTER_LAYOUT = RecordLayout(
    min_fields=8,
    strings=(("topic", 0), ("uid", 1), ("gender", 6), ("verified", 7)),
    order=("topic", "uid", "gender", "verified"),
)

USER_COLUMNS = USER_LAYOUT.order
USER_VALUE_COLUMNS = USER_COLUMNS[1:]


def _field(parts: Column, index: int) -> Column:
    return fx.trim_control(F.get(parts, index))


def parse_records(records: DataFrame, layout: RecordLayout, tolerant: bool = False,
                  keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """All records with typed columns and ``reason`` (null when accepted).

    The record is split once into an array. The typed fields and the first failing rule are
    built as one struct and unpacked with a single-row ``inline``: a filter on ``reason`` then
    stays above the generator instead of being pushed into the scan, where it would split the
    record again for every rule it checks. The whole parse is one pipelined stage without a
    shuffle.
    """
    text = fx.decoded(F.col("value"))
    staged = records.select(*[F.col(c) for c in keep], fx.utf8_ok(F.col("value")).alias("_valid"),
                            F.split(text, "\t+" if tolerant else "\t", -1).alias("_parts"))
    parts = F.col("_parts")
    typed = {name: _field(parts, idx) for name, idx in layout.strings}
    number_ok = F.lit(True)
    for name, idx in layout.numbers:
        part = _field(parts, idx)
        typed[name] = fx.integer_part(part)
        number_ok = number_ok & fx.is_plain_decimal(part) & typed[name].isNotNull()
    flag_ok = F.lit(True)
    for name, idx in layout.flags:
        part = _field(parts, idx)
        typed[name] = fx.flag_value(part)
        flag_ok = flag_ok & fx.is_flag(part)
    reason = (
        F.when(~F.col("_valid"), F.lit("bad_utf8"))
        .when(F.size(parts) < layout.min_fields, F.lit("too_few_fields"))
        .when(~number_ok, F.lit("bad_number"))
        .when(~flag_ok, F.lit("bad_flag"))
    )
    row = F.struct(*[typed[name].alias(name) for name in layout.order], reason.alias("reason"))
    return staged.select(*[F.col(c) for c in keep], F.inline(F.array(row)))


def split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reason``, rejected ``(record_id, reason)`` rows)."""
    good = parsed.where(F.col("reason").isNull()).drop("reason")
    bad = parsed.where(F.col("reason").isNotNull()).select("record_id", "reason")
    return good, bad


def parse_posts(post_records: DataFrame, tolerant: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed posts and rejected post records. ``tolerant`` merges runs of tabs."""
    return split(parse_records(post_records, POST_LAYOUT, tolerant))


def parse_comments(comment_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed comments (with the bus time ``sent_at``) and rejected comment records."""
    parsed = parse_records(comment_records, COMMENT_LAYOUT, keep=("record_id", "sent_at"))
    good = parsed.where(F.col("reason").isNull()).select(
        "record_id", "sent_at", "topic", "message_id", "text", "uid")
    bad = parsed.where(F.col("reason").isNotNull()).select("record_id", "reason")
    return good, bad


def parse_users(user_records: DataFrame, tolerant: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed profiles (seven strings, two counts, one flag) and rejected profile records."""
    return split(parse_records(user_records, USER_LAYOUT, tolerant))


def parse_topic_commenters(commenter_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Topic, uid, gender text and verified text from the pre-joined commenter records."""
    return split(parse_records(commenter_records, COMMENTER_LAYOUT))


def rejected_summary(**rejects: DataFrame) -> DataFrame:
    """Per (source, reason): rejected records and the smallest rejected record_id."""
    frames = [df.select(F.lit(src).alias("source"), "reason", "record_id") for src, df in rejects.items()]
    union = frames[0]
    for df in frames[1:]:
        union = union.unionByName(df)
    return union.groupBy("source", "reason").agg(
        F.count("*").alias("records"), F.min("record_id").alias("first_record_id"))
