"""Text classification: multinomial naive Bayes over hashed term counts.

Training is MLlib's distributed NaiveBayes (one aggregation pass over the corpus) on
HashingTF features, so there is no vocabulary to gather on the driver. The fitted model
is a PipelineModel that maps a token column straight to a label string, and is saved and
reloaded with MLlib's model persistence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.codes import NEGATIVE, POSITIVE
from moodlens.sources.storage import complete_versions, mark_complete, new_version

FEATURE_WIDTH = 1 << 16
SENTIMENT_LABELS = (POSITIVE, NEGATIVE)
NEWS_LABELS = ("体育", "财经", "科技", "娱乐", "社会")


def train_classifier(docs: DataFrame, labels: list[str] | tuple[str, ...], tokens: str = "tokens",
                     label: str = "label", smoothing: float = 1.0) -> PipelineModel:
    """Fit naive Bayes on ``(tokens, label)`` rows whose label is one of ``labels``."""
    labels = list(labels)
    label_idx = (F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label)) - 1).cast("double")
    train = docs.select(tokens, label_idx.alias("_label_idx")).where(F.col("_label_idx") >= 0)
    tf = HashingTF(inputCol=tokens, outputCol="_features", numFeatures=FEATURE_WIDTH)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label_idx", predictionCol="_prediction",
                    rawPredictionCol="_raw", probabilityCol="_probability",
                    smoothing=smoothing, modelType="multinomial")
    fitted = Pipeline(stages=[tf, nb]).fit(train)
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_label", labels=labels)
    return PipelineModel(stages=[*fitted.stages, to_label])


def predict(model: PipelineModel, docs: DataFrame, out: str = "label") -> DataFrame:
    """Add the predicted label string as column ``out``."""
    scored = model.transform(docs)
    return scored.drop("_features", "_raw", "_probability", "_prediction").withColumnRenamed(
        "predicted_label", out)


_LOADED: dict = {}


def train_or_load(spark: SparkSession, path: str, train) -> PipelineModel:
    """Load the newest model saved below ``path``; otherwise call ``train()`` and save its result.

    A save is marked as complete at its end, so an interrupted one is passed over.
    A model once loaded or trained is kept for the rest of the Spark application.
    """
    key = (spark.sparkContext.applicationId, path)
    if key in _LOADED:
        return _LOADED[key]
    versions = complete_versions(spark, path)
    if versions:
        model = PipelineModel.load(f"{path}/{versions[-1]}")
    else:
        model = train()
        version = f"{path}/{new_version()}"
        model.write().save(version)
        mark_complete(spark, version)
    _LOADED[key] = model
    return model


def holdout_accuracy(docs: DataFrame, labels, test_mask, tokens: str = "tokens") -> DataFrame:
    """Accuracy of a model fitted on the rows outside ``test_mask`` and scored on the rest.

    Returns one row: ``n_test`` and ``accuracy`` (null when there are no test rows).
    """
    test = docs.where(test_mask)
    train = docs.where(~test_mask)
    model = train_classifier(train, labels, tokens)
    scored = predict(model, test.withColumnRenamed("label", "_truth"), "predicted")
    return scored.agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("predicted") == F.col("_truth")).cast("double")).alias("accuracy"))


def positive_share(labelled: DataFrame, key: str = "message_id", label: str = "label") -> DataFrame:
    """Per key: labelled rows and the share labelled positive."""
    return labelled.groupBy(key).agg(
        F.count("*").alias("comments"),
        (F.count_if(F.col(label) == POSITIVE) / F.count("*")).alias("positive"))
