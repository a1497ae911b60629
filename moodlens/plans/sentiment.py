"""Sentiment and news-category jobs: train or load the classifiers, label comments and
posts, compute each post's positive share and write the served tables."""

from __future__ import annotations


from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.codes import POSITIVE, post_day, post_verdict, region_code, sentiment_split
from moodlens.operators import classify, parse, store
from moodlens.plans import inputs
from moodlens.plans.text import TextKit, corpus_tokens, text_kit
from moodlens.session import work_path
from moodlens.sources.inputs import input_table
from moodlens.sources.storage import files_key, replace_table

TASK_LABELS = {"sentiment": classify.SENTIMENT_LABELS, "news": classify.NEWS_LABELS}


def _model_path(spark: SparkSession, data_dir: str, task: str) -> str:
    """A folder for each state of the files that a model is trained from, so a changed corpus gets a new model."""
    files = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("labelled_texts", "lexicon", "stop_words")]
    return work_path(spark, "models", f"{task}-{files_key(spark, *files)}")


def task_model(spark: SparkSession, data_dir: str, task: str, kit: TextKit | None = None) -> PipelineModel:
    """The classifier of a task ('sentiment' or 'news'): loaded if saved, else trained and saved."""
    kit = kit or text_kit(spark, data_dir)

    def train():
        docs = corpus_tokens(spark, data_dir, task, kit)
        return classify.train_classifier(docs, TASK_LABELS[task])

    return classify.train_or_load(spark, _model_path(spark, data_dir, task), train)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or load) the sentiment model and list its classes with their training size
    and log prior."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    nb = model.stages[1]
    labels = list(TASK_LABELS["sentiment"])
    priors = spark.createDataFrame(
        [(labels[i], float(p)) for i, p in enumerate(nb.pi.toArray())], "label string, log_prior double")
    docs = corpus_tokens(spark, data_dir, "sentiment", kit).groupBy("label").agg(F.count("*").alias("documents"))
    return priors.join(docs, "label", "left").select("label", "documents", "log_prior")


def _labelled_comments(spark: SparkSession, data_dir: str, kit: TextKit, model: PipelineModel) -> DataFrame:
    docs = kit.filtered(inputs.comments(spark, data_dir))
    return classify.predict(model, docs)


def labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted comment record with all its columns and the label of the sentiment model."""
    kit = text_kit(spark, data_dir)
    return _labelled_comments(spark, data_dir, kit, task_model(spark, data_dir, "sentiment", kit))


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted comment record labelled 正面 or 负面."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    return _labelled_comments(spark, data_dir, kit, model).select("record_id", "message_id", "uid", "text", "label")


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored post's own text labelled 正面 or 负面."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    return classify.predict(model, kit.filtered(inputs.post_store(spark, data_dir))).select("message_id", "label")


def positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commented post: comment records and the share labelled positive."""
    return classify.positive_share(comment_sentiment(spark, data_dir))


def served_posts(spark: SparkSession, data_dir: str, kit: TextKit, model: PipelineModel,
                  labelled_comments: DataFrame, how: str = "inner") -> DataFrame:
    """Labelled posts with their positive share. ``how="inner"`` serves only posts that have
    comments (the served table); ``"left"`` keeps the others with null shares."""
    posts = inputs.tolerant_post_store(spark, data_dir)
    labelled_posts = classify.predict(model, kit.filtered(posts), "post_label")
    shares = classify.positive_share(labelled_comments)
    served = labelled_posts.join(shares, "message_id", how)
    return served.select("message_id", "topic", "create_time", "text", "reposts", "n_comments", "likes",
                         "post_label", "comments", "positive")


def sentiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served post rows computed without writing them."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    return served_posts(spark, data_dir, kit, model, _labelled_comments(spark, data_dir, kit, model))


def sentiment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: label comments and posts, write the served post, comment and profile tables.

    The labelled comments are written first and read back, so the post shares and the
    comment table come from one classification pass.
    """
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    post_records = input_table(spark, data_dir, "post_records")
    _, post_bad = parse.parse_posts(post_records, tolerant=True)
    users, user_bad = parse.parse_users(input_table(spark, data_dir, "user_records"), tolerant=True)
    replace_table(post_bad, work_path(spark, "quarantine", "posts_tolerant"))
    replace_table(user_bad, work_path(spark, "quarantine", "users_tolerant"))
    replace_table(inputs.comment_rejects(spark, data_dir), work_path(spark, "quarantine", "comments"))
    labelled = _labelled_comments(spark, data_dir, kit, model).select(
        "record_id", "message_id", "uid", "text", "label")
    labelled = replace_table(labelled, work_path(spark, "served", "comments"))
    replace_table(store.user_store(users).drop("record_id"), work_path(spark, "served", "profiles"))
    served = served_posts(spark, data_dir, kit, model, labelled)
    return replace_table(served, work_path(spark, "served", "posts"))


def post_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall verdict per served post."""
    rows = sentiment_rows(spark, data_dir)
    return rows.select("message_id", "positive", "post_label",
                       post_verdict(F.col("positive"), F.col("post_label")).alias("verdict"))


def sentiment_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served post, the rounded positive share and its exact complement."""
    rows = sentiment_rows(spark, data_dir)
    pos, neg = sentiment_split(F.col("positive"))
    return rows.select("message_id", pos.alias("positive_part"), neg.alias("negative_part"))


def comments_of_post(spark: SparkSession, data_dir: str, message_id: str = "4418000000000000") -> DataFrame:
    """One post's comments with their sentiment labels."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    rows = inputs.comments(spark, data_dir).where(F.col("message_id") == F.lit(message_id))
    return classify.predict(model, kit.filtered(rows)).select("record_id", "uid", "text", "label")


def sentiment_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy per task: test rows are doc_id % 5 = 0 with non-empty text."""
    kit = text_kit(spark, data_dir)
    out = None
    for task, labels in TASK_LABELS.items():
        docs = corpus_tokens(spark, data_dir, task, kit)
        test_mask = ((F.col("doc_id") % 5) == 0) & (F.length("text") > 0)
        train_mask = (F.col("doc_id") % 5) != 0
        docs = docs.where(test_mask | train_mask)
        acc = classify.holdout_accuracy(docs, labels, test_mask).select(
            F.lit(task).alias("task"), "n_test", "accuracy")
        out = acc if out is None else out.unionByName(acc)
    return out


def post_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: assign every post (tolerant parse, latest record) one news category."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "news", kit)
    posts = inputs.tolerant_post_store(spark, data_dir)
    labelled = classify.predict(model, kit.filtered(posts), "category").select("message_id", "category")
    return replace_table(labelled, work_path(spark, "results", "post_category"))


def topic_sentiment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and commenter region code: comment records and the positive share.

    Labels are counted per (topic, uid) before the profile join.
    """
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    labelled = _labelled_comments(spark, data_dir, kit, model)
    per_user = labelled.groupBy("topic", "uid").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == POSITIVE).alias("pos"))
    profile = inputs.user_store(spark, data_dir).select("uid", "location")
    joined = per_user.join(profile, "uid", "inner").withColumn("code", region_code(F.col("location")))
    grouped = joined.groupBy("topic", "code").agg(F.sum("n").alias("comments"), F.sum("pos").alias("pos"))
    return grouped.select("topic", "code", F.col("comments").cast("bigint").alias("comments"),
                          (F.col("pos") / F.col("comments")).alias("positive"))


def topic_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: stored posts and the share the model labels positive."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "sentiment", kit)
    posts = classify.predict(model, kit.filtered(inputs.post_store(spark, data_dir)))
    days = posts.withColumn("day", post_day(F.col("create_time")))
    return days.groupBy("topic", "day").agg(
        F.count("*").alias("posts"),
        (F.count_if(F.col("label") == POSITIVE) / F.count("*")).alias("positive"))


def category_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news category and creation day, the number of posts (tolerant parse, latest
    record per post, as categorised by post_categories); a null day is its own group."""
    kit = text_kit(spark, data_dir)
    model = task_model(spark, data_dir, "news", kit)
    posts = inputs.tolerant_post_store(spark, data_dir)
    labelled = classify.predict(model, kit.filtered(posts), "category")
    days = labelled.withColumn("day", post_day(F.col("create_time")))
    return days.groupBy("category", "day").agg(F.count("*").alias("posts"))
