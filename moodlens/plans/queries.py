"""Named queries over a folder of raw input tables.

Every function takes ``(spark, data_dir)`` plus optional parameters with the defaults the
reports use, and returns a DataFrame. Jobs (``load_*``, ``*_table`` and the like) also write
their result as a new version of a table below the session's checkpoint folder and return
the rows as read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.codes import gender_code as gender_code_expr
from moodlens.functions.codes import post_day, region_code
from moodlens.operators import audience, parse, quality, ranking, reports, store, words
from moodlens.plans import inputs
from moodlens.plans.text import comment_tokens as _comment_tokens
from moodlens.plans.text import post_tokens as _post_tokens
from moodlens.plans.text import text_kit
from moodlens.session import folder_key, work_path
from moodlens.sources import reference
from moodlens.sources.inputs import input_table
from moodlens.sources.storage import complete_versions, read_latest, replace_table


# --- parsing and ingest ---------------------------------------------------------------

def _rejects(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_path(spark, "quarantine", folder_key(data_dir), name)


def _accepted(spark: SparkSession, data_dir: str, name: str, parsed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The accepted rows; the rejected records are stored with their reason."""
    good, bad = parsed
    replace_table(bad, _rejects(spark, data_dir, name))
    return good


def rejected_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """``record_id, reason`` of what the last run of a parse query or load job could not parse."""
    return read_latest(spark, _rejects(spark, data_dir, name))


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post rows from every accepted raw post record (single-tab mode); stores the others."""
    return _accepted(spark, data_dir, "posts", parse.parse_posts(input_table(spark, data_dir, "post_records")))


def parse_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed comment rows from every accepted raw comment record; stores the others."""
    return _accepted(spark, data_dir, "comments", parse.parse_comments(input_table(spark, data_dir, "comment_records")))


def parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile rows from every accepted raw profile record (single-tab mode); stores the others."""
    return _accepted(spark, data_dir, "users", parse.parse_users(input_table(spark, data_dir, "user_records")))


def parse_posts_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts where runs of tabs count as one separator; stores the rejected records."""
    return _accepted(spark, data_dir, "posts_tolerant", parse.parse_posts(input_table(spark, data_dir, "post_records"), tolerant=True))


def parse_users_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profiles where runs of tabs count as one separator; stores the rejected records."""
    return _accepted(spark, data_dir, "users_tolerant", parse.parse_users(input_table(spark, data_dir, "user_records"), tolerant=True))


def parse_topic_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, uid, gender text and verified text of the pre-joined commenter records."""
    return inputs.commenters(spark, data_dir)


def _ingest(spark: SparkSession, data_dir: str, name: str, good: DataFrame, bad: DataFrame, keyed: DataFrame) -> DataFrame:
    replace_table(bad, _rejects(spark, data_dir, name))
    return replace_table(keyed, work_path(spark, "stores", folder_key(data_dir), name))


def load_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job: quarantine rejected post records, write the latest record per post."""
    good, bad = parse.parse_posts(input_table(spark, data_dir, "post_records"))
    return _ingest(spark, data_dir, "posts", good, bad, store.post_store(good))


def load_comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job: quarantine rejected comments, write one row per (message_id, uid)."""
    good, bad = parse.parse_comments(input_table(spark, data_dir, "comment_records"))
    return _ingest(spark, data_dir, "comments", good, bad, store.comment_store(good))


def load_user_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job: quarantine rejected profiles, write the latest profile per uid."""
    good, bad = parse.parse_users(input_table(spark, data_dir, "user_records"))
    return _ingest(spark, data_dir, "users", good, bad, store.user_store(good))


def rejected_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw records per source and first failing rule."""
    return parse.rejected_summary(
        posts=inputs.post_rejects(spark, data_dir),
        comments=inputs.comment_rejects(spark, data_dir),
        users=inputs.user_rejects(spark, data_dir))


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean stop-word set."""
    return inputs.stop_words(spark, data_dir)


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training documents with task and label from their folders."""
    return inputs.corpus(spark, data_dir)


# --- ranking and reports -----------------------------------------------------------------

def hot_post_ranking(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Job: the n hottest post records by weighted min-max scaled engagement."""
    good, bad = parse.parse_posts(input_table(spark, data_dir, "post_records"))
    replace_table(bad, _rejects(spark, data_dir, "posts"))
    return replace_table(ranking.hot_posts(good, n), _result(spark, data_dir, "topn"))


def hot_post_ranking_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The hot-post ranking computed without writing it."""
    return ranking.hot_posts(inputs.posts(spark, data_dir), n)


def hot_post_details(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Ranked hot posts with their stored details, rank from 1."""
    top = ranking.hot_posts(inputs.posts(spark, data_dir), n)
    return ranking.hot_post_details(top, inputs.post_store(spark, data_dir))


def search_posts(spark: SparkSession, data_dir: str, term: str | None = "高温") -> DataFrame:
    """Stored posts whose topic contains the term (SQL wildcards live)."""
    found = reports.search_posts(inputs.post_store(spark, data_dir), term)
    return found.select("message_id", "topic", "create_time", "reposts", "n_comments", "likes")


def paginate_posts(spark: SparkSession, data_dir: str, term: str | None = "", page: int = 1,
                   size: int = 15) -> DataFrame:
    """One clamped page of the search result, sorted by message_id."""
    found = reports.search_posts(inputs.post_store(spark, data_dir), term)
    return ranking.paginate(found.select("message_id", "topic", "create_time"), ["message_id"], page, size)


def first_keys_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n stored profiles with the smallest uids."""
    return ranking.first_by_key(inputs.user_store(spark, data_dir), "uid", n).select("uid", "name", "location")


def engagement_series(spark: SparkSession, data_dir: str, term: str | None = "") -> DataFrame:
    """Topic, id and engagement counts of each matching stored post."""
    return reports.engagement_series(inputs.post_store(spark, data_dir), term)


def posts_in_time_range(spark: SparkSession, data_dir: str, start: str | None = "2020-06-01",
                        stop: str | None = "2020-06-30") -> DataFrame:
    """Stored posts whose creation time text lies in the inclusive range."""
    rows = reports.filter_time(inputs.post_store(spark, data_dir), start, stop)
    return rows.select("message_id", "topic", "create_time")


def topic_post_counts(spark: SparkSession, data_dir: str, start: str | None = "2020-06-01",
                      stop: str | None = "2020-06-30") -> DataFrame:
    """Stored posts per topic within the optional range."""
    return reports.topic_counts(inputs.post_store(spark, data_dir), start, stop)


def post_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's calendar day from its creation time text."""
    return inputs.post_store(spark, data_dir).select(
        "message_id", "create_time", post_day(F.col("create_time")).alias("day"))


def topic_daily_counts(spark: SparkSession, data_dir: str, topic: str | None = "高温天气",
                       start: str | None = "2020-07-01", stop: str | None = "2020-07-31") -> DataFrame:
    """Stored posts per topic per day, filters optional."""
    return reports.topic_daily_counts(inputs.post_store(spark, data_dir), topic, start, stop)


# --- audience ---------------------------------------------------------------------------

def comments_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted comments with the commenter's stored profile."""
    return audience.comments_with_users(inputs.comments(spark, data_dir), inputs.user_store(spark, data_dir))


def region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored profile's location and region code."""
    return inputs.user_store(spark, data_dir).select(
        "uid", "location", region_code(F.col("location")).alias("code"))


def gender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored profile's gender text and code."""
    return inputs.user_store(spark, data_dir).select(
        "uid", "gender", gender_code_expr(F.col("gender")).alias("code"))


def topic_location_rows(spark: SparkSession, data_dir: str, combine: str = "max") -> DataFrame:
    counts = audience.location_counts(inputs.comments(spark, data_dir), inputs.user_store(spark, data_dir))
    return audience.location_pivot(counts, combine)


def topic_location_table(spark: SparkSession, data_dir: str, combine: str = "max") -> DataFrame:
    """Job: per topic, commenters by region code as one wide row."""
    return replace_table(topic_location_rows(spark, data_dir, combine), _result(spark, data_dir, "location"))


def topic_location_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, one row per named region with its count."""
    return audience.location_map(topic_location_rows(spark, data_dir))


def commenter_demographics_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.commenter_demographics(inputs.commenters(spark, data_dir))


def commenter_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per topic, commenters in total, by gender and by verification."""
    return replace_table(commenter_demographics_rows(spark, data_dir),
                         _result(spark, data_dir, "comment_user"))


def _result(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_path(spark, "results", folder_key(data_dir), name)


def demographic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, gender and verification percentages within their own bases."""
    return audience.demographic_shares(commenter_demographics_rows(spark, data_dir))


def commenter_demographics_from_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographics table from comments joined to stored profiles."""
    return audience.demographics_from_comments(inputs.comments(spark, data_dir), inputs.user_store(spark, data_dir))


def influential_comments(spark: SparkSession, data_dir: str, min_followers: int = 100000) -> DataFrame:
    """Comments by users with more than ``min_followers`` followers."""
    return audience.influential_comments(comments_with_users(spark, data_dir), min_followers)


def user_lookup(spark: SparkSession, data_dir: str,
                uids: tuple[str, ...] = ("1000000000", "1000000001", "1000000002")) -> DataFrame:
    """Stored profiles of the given uids."""
    found = reports.lookup_by_key(inputs.user_store(spark, data_dir), "uid", list(uids))
    return found.drop("record_id")


def keyed_scan_by_value(spark: SparkSession, data_dir: str, column: str | None = "location",
                        value: str | None = "北京") -> DataFrame:
    """The user store whole, or the rows whose column equals the value."""
    return reports.scan_where(inputs.user_store(spark, data_dir), "uid", column, value)


def comment_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct (message_id, uid) keys that glue to the same string."""
    return quality.key_collisions(inputs.comments(spark, data_dir))


# --- words ------------------------------------------------------------------------------

def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted comment's text segmented against the lexicon."""
    kit = text_kit(spark, data_dir)
    return kit.tokens(inputs.comments(spark, data_dir)).select("record_id", "topic", "tokens")


def filter_stop_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented comments without stop words, numbers, Latin words and punctuation."""
    return _comment_tokens(spark, data_dir).select("record_id", "topic", "tokens")


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-filtered comment tokens without single characters and function words."""
    kit = text_kit(spark, data_dir)
    return kit.content(inputs.comments(spark, data_dir)).select("record_id", "topic", "tokens")


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment texts without white space and '&nbsp;', segmented, punctuation dropped."""
    kit = text_kit(spark, data_dir)
    return kit.cleaned(inputs.comments(spark, data_dir)).select("record_id", "tokens")


def topic_word_cloud_rows(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    return words.topic_word_counts(_comment_tokens(spark, data_dir), min_count)


def topic_word_cloud(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Job: word counts per topic at or above ``min_count``, written as the word cloud."""
    return replace_table(topic_word_cloud_rows(spark, data_dir, min_count),
                         _result(spark, data_dir, "wordcloud"))


def topic_word_frequencies(spark: SparkSession, data_dir: str, topic: str = "高温天气") -> DataFrame:
    """One topic's word counts, most frequent first."""
    kit = text_kit(spark, data_dir)
    rows = inputs.comments(spark, data_dir).where(F.col("topic") == F.lit(topic))
    return words.word_frequencies(kit.filtered(rows))


def comments_of_topic(spark: SparkSession, data_dir: str, topic: str = "高温天气") -> DataFrame:
    """One topic's comments with the commenter's location and filtered tokens."""
    kit = text_kit(spark, data_dir)
    rows = inputs.comments(spark, data_dir).where(F.col("topic") == F.lit(topic))
    profile = inputs.user_store(spark, data_dir).select("uid", "location")
    joined = kit.filtered(rows).join(profile, "uid", "inner")
    return joined.select("record_id", "message_id", "uid", "location", "tokens")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct comment token with a dense index from 0."""
    return words.build_vocabulary(_comment_tokens(spark, data_dir))


def binary_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored post, its distinct tokens known to the comment vocabulary."""
    kit = text_kit(spark, data_dir)
    vocab = words.build_vocabulary(_comment_tokens(spark, data_dir, kit))
    return words.binary_term_vectors(_post_tokens(spark, data_dir, kit), vocab, "message_id")


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts (2^18 slots) of every segmented comment."""
    return words.hashed_term_frequencies(_comment_tokens(spark, data_dir), "record_id")


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every word of every segmented comment."""
    weights, _, _ = words.tf_idf(_comment_tokens(spark, data_dir), "record_id")
    return weights


def score_new_with_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts weighted with document frequencies fitted on comments."""
    kit = text_kit(spark, data_dir)
    _, n_docs, dfs = words.tf_idf(_comment_tokens(spark, data_dir, kit), "record_id")
    return words.score_with_idf(_post_tokens(spark, data_dir, kit), "message_id", n_docs, dfs)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, vocabulary, non-zero entries and weight range of comment TF-IDF."""
    weights, n_docs, _ = words.tf_idf(_comment_tokens(spark, data_dir), "record_id")
    return words.feature_summary(weights, n_docs)


# --- orders and overview --------------------------------------------------------------

def order_amount_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order amount per delivery address from the CSV order report."""
    lines = input_table(spark, data_dir, "order_report_lines")
    header = reference.report_header(lines)
    return reference.sum_by_address(reference.order_report(lines, header))


def hot_topics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n topics with the most accepted comment records."""
    counts = inputs.comments(spark, data_dir).groupBy("topic").agg(F.count("*").alias("comments"))
    order = [F.col("comments").desc(), F.col("topic").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "topic", "comments")


def posts_without_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts that no accepted comment refers to.

    The commented ids are made distinct first (combined on the map side), so a viral post's
    many comments become one row before the anti join.
    """
    commented = inputs.comments(spark, data_dir).select("message_id").distinct()
    return inputs.post_store(spark, data_dir).join(commented, "message_id", "left_anti").select(
        "message_id", "topic", "n_comments")


def duplicate_profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids whose profile was accepted more than once, with version statistics."""
    return quality.duplicate_profile_versions(inputs.users(spark, data_dir))


def approx_topic_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: comment records and an estimate of distinct commenters."""
    return quality.approx_topic_audience(inputs.comments(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: stored posts and approximate likes quantiles."""
    return quality.approx_engagement_quantiles(inputs.post_store(spark, data_dir))


def topic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: stored posts, comment records, distinct commenters and the top word."""
    kit = text_kit(spark, data_dir)
    toks = _comment_tokens(spark, data_dir, kit)
    counts = words.topic_word_counts(toks, min_count=1)
    return quality.topic_overview(inputs.post_store(spark, data_dir), inputs.comments(spark, data_dir), counts)


def topic_hot_posts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per topic, the k hottest stored posts by the heat score, scaled over the whole store.

    Ties go to the smaller message_id.
    """
    store = inputs.post_store(spark, data_dir)
    scored = ranking.heat_score(ranking.minmax_scale(store, list(ranking.HEAT_WEIGHTS)))
    top = ranking.top_per_group(scored, "topic", [F.col("weight").desc(), F.col("message_id").asc()], k)
    return top.select("topic", "rank", "message_id", "weight", "reposts", "n_comments", "likes")


def topic_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: stored posts and their summed reposts, comment counts and likes."""
    return inputs.post_store(spark, data_dir).groupBy("topic").agg(
        F.count("*").alias("posts"), F.sum("reposts").alias("reposts"),
        F.sum("n_comments").alias("n_comments"), F.sum("likes").alias("likes"))


def comment_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and hour of arrival on the message bus (UTC), the accepted comment records.

    Comments carry no creation time, so the bus time is the only clock for live volume.
    """
    comments = inputs.comments(spark, data_dir)
    hour = F.date_trunc("hour", F.col("sent_at")).alias("hour")
    return comments.groupBy("topic", hour).agg(F.count("*").alias("comments"))


def verified_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commenter region code: accepted comment records by stored profiles, how many of
    them come from verified profiles, and that share. Comments are counted per user before
    the profile join, so a prolific commenter adds one joined row."""
    per_user = inputs.comments(spark, data_dir).groupBy("uid").agg(F.count("*").alias("n"))
    profile = inputs.user_store(spark, data_dir).select("uid", "verified", "location")
    joined = per_user.join(profile, "uid", "inner").withColumn("code", region_code(F.col("location")))
    grouped = joined.groupBy("code").agg(
        F.sum("n").alias("comments"), F.sum(F.when(F.col("verified"), F.col("n")).otherwise(0)).alias("verified"))
    return grouped.select("code", F.col("comments").cast("bigint").alias("comments"),
                          F.col("verified").cast("bigint").alias("verified"),
                          (F.col("verified") / F.col("comments")).alias("verified_share"))
