"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each group of documents gets a minimum-covariance-determinant estimate of its text statistics: the
centre and covariance of the most concentrated part of its documents. Several starts are concentrated
side by side, and the one with the smallest determinant is kept. Documents far from their group's
centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import stored

MIN_WORDS, MOST_REPEATED_PERCENT = 50, 50
SYMBOLS = "#*$%&|<>"
# Share of a group that the estimate rests on, rounds of concentration (the first few for every start, the others for
# the best one), and the chance that a normal document is rejected.
SHARE, TRIAL_ROUNDS, ROUNDS, TAIL = 0.75, 2, 5, 1e-6
# Spread that every group has besides its own, in the units of the features. In all but a thousandth of clean
# documents, at most a third of the lines and a quarter of the words are repeated: as far as these spreads let a
# text go within TAIL. Symbols may make up 1.5 % of a text where the others of its group have none.
SPREAD = {"length": 0.5, "word_length": 0.05, "symbols": 0.02, "repeated_lines": 0.11, "repeated_words": 0.16}
# Steps of squared distance per doubling.
STEPS = 16

ESTIMATE = "_lang string, _source string, start int, centre array<double>, inverse array<double>, scale double, determinant double"

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"


def text_stats(text: str | None) -> tuple[int, ...]:
    """The statistics of ``STATS``; ``n_lines`` counts lines with a word."""
    text = text or ""
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.encode().split())
    blanks = sum(map(text.count, " \t\n\r\x0b\x0c"))
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        times, mark = Counter(triples), bytearray(len(words))
        for i, triple in enumerate(triples):
            if times[triple] > 1:
                mark[i:i + 3] = b"\1\1\1"
        repeated = sum(mark)
    return (len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), lines.total() - len(lines), repeated,
            lines.total())


def quality_stats(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the statistics of each whole text; null counts as empty."""
    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=[x.split()[0] for x in STATS.split(", ")])

    return docs.select("doc_id", "lang", "source", stats("text").alias("s")).select("doc_id", "lang", "source", "s.*")


def features() -> dict[str, F.Column]:
    """The statistics as features that are near normal in clean text."""
    return {
        "length": F.log1p("n_words"),
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.sqrt(F.col("n_symbols") / F.col("word_chars")),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
    }


def chi_squared_quantile(p: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(p) * spread ** 0.5) ** 3


def concentrated(steps: pd.DataFrame, share: float, spread: np.ndarray) -> tuple[list[float], list[float], float]:
    """Centre, inverse covariance and its log determinant, of the ``share`` of documents with the smallest distances.

    ``steps`` has a row per step of distance: its number, count, sums, and sums of products. The
    variances get ``spread`` squared on top, as a group can be small or constant.
    """
    d = len(spread)
    steps = steps.sort_values("step")
    n = steps["n"].to_numpy(float)
    part = np.clip((share * n.sum() - (np.cumsum(n) - n)) / n, 0, 1)
    weight = (part * n).sum()
    centre = part @ np.stack(steps["sums"]) / weight
    products = (part @ np.stack(steps["products"])).reshape(d, d) / weight - np.outer(centre, centre)
    covariance = products + np.diag(spread ** 2)
    return centre.tolist(), np.linalg.inv(covariance).ravel().tolist(), float(np.linalg.slogdet(covariance)[1])


def starts(centre: np.ndarray, scale: np.ndarray, *products: np.ndarray) -> list[tuple[list[float], list[float]]]:
    """Centres and inverse covariances to start from: one without correlations, and one with those of each ``products``."""
    found = [np.eye(len(scale))]
    for p in products:
        width = np.sqrt(np.maximum(p.diagonal(), 1e-12))
        # A little of the unit matrix keeps features that always move together apart.
        found.append(0.95 * p / np.outer(width, width) + 0.05 * np.eye(len(scale)))
    return [(centre.tolist(), np.linalg.inv(c * np.outer(scale, scale)).ravel().tolist()) for c in found]


def outlier_distances(stats: DataFrame, share: float = SHARE, rounds: int = ROUNDS) -> DataFrame:
    """``stats`` with ``distance``, the squared Mahalanobis distance from its language and source.

    The starts take their centre and scales from the quartiles, and their correlations from the
    directions in which documents lie from the centre, from offsets bounded by tanh, or from nothing.
    Every round is one aggregation over all rows, into a few hundred steps of distance per group and start.
    """
    columns = features()
    d, spread = len(columns), np.array([SPREAD[c] for c in columns])
    group = ["lang", "source"]
    rows = stats.withColumn("x", F.array(*columns.values()))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))

    def products(x) -> F.Column:
        return F.array(*[F.sum(x[min(i, j)] * x[max(i, j)]) for i in range(d) for j in range(d)])

    medians = [F.percentile(F.round(c, 2), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}")
               for i, c in enumerate(columns.values())]
    scale = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(float(spread[i]))) for i in range(d)]
    middles = stored(stats.groupBy(*group).agg(*medians).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.array(*[F.col(f"q{i}")[1] for i in range(d)]).alias("centre"),
        F.array(*scale).alias("widths")), "middles")
    off = rows.join(middles, same).withColumn("z", F.array(*[(F.col("x")[i] - F.col("centre")[i]) / F.col("widths")[i] for i in range(d)]))
    length = F.sqrt(sum((F.col("z")[i] * F.col("z")[i] for i in range(d)), F.lit(1e-12)))
    off = off.select(*group, "centre", "widths", F.transform("z", F.tanh).alias("bounded"),
                     F.array(*[F.col("z")[i] / length for i in range(d)]).alias("direction"))
    off = off.groupBy(*group).agg(F.any_value("centre").alias("centre"), F.any_value("widths").alias("widths"),
                                  products(F.col("direction")).alias("directions"), products(F.col("bounded")).alias("bounded"))

    def begin(groups: pd.DataFrame) -> pd.DataFrame:
        row = groups.iloc[0]
        made = starts(row["centre"], row["widths"], *[row[c].reshape(d, d) for c in ("directions", "bounded")])
        return pd.DataFrame([(row["lang"], row["source"], i, *m, 1.0, 0.0) for i, m in enumerate(made)],
                            columns=[c.split()[0] for c in ESTIMATE.split(", ")])

    def measured(estimate: DataFrame) -> DataFrame:
        off = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
        total = sum((off[i] * off[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d)), F.lit(0.0))
        return rows.join(stored(estimate, "estimates"), same).withColumn("distance", total / F.col("scale"))

    def refit(groups: pd.DataFrame) -> pd.DataFrame:
        centre, inverse, determinant = concentrated(groups, share, spread)
        return pd.DataFrame({"_lang": groups["lang"][:1], "_source": groups["source"][:1], "start": groups["start"][:1], "centre": [centre],
                             "inverse": [inverse], "scale": [1.0], "determinant": [determinant]})

    estimate = off.groupBy(*group).applyInPandas(begin, ESTIMATE)
    step = F.floor(F.log2(F.col("distance") + 1e-6) * STEPS).cast("int")
    for done in range(1, rounds + 1):
        sums = F.array(*[F.sum(F.col("x")[i]) for i in range(d)])
        steps = measured(estimate).groupBy(*group, "start", step.alias("step")).agg(
            F.count("*").alias("n"), sums.alias("sums"), products(F.col("x")).alias("products"))
        estimate = steps.groupBy(*group, "start").applyInPandas(refit, ESTIMATE)
        if done == min(TRIAL_ROUNDS, rounds):
            best = F.min_by(F.struct("start", "centre", "inverse", "scale", "determinant"), F.struct("determinant", "start"))
            estimate = estimate.groupBy("_lang", "_source").agg(best.alias("best")).select("_lang", "_source", "best.*")
    # The middle document of each group gets the distance that a normal law gives it.
    estimate = stored(estimate, "estimates")
    middle = measured(estimate).groupBy(*group).agg(F.percentile(step, F.lit(0.5)).alias("middle"))
    scale = F.greatest(F.pow(F.lit(2.0), F.col("middle") / STEPS) / chi_squared_quantile(0.5, d), F.lit(1.0))
    fitted = estimate.drop("scale").join(middle, same).select(
        "_lang", "_source", "centre", "inverse", scale.alias("scale"))
    return measured(fitted).select(*stats.columns, "distance")


def judge_quality(docs: DataFrame, tail: float = TAIL) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    Texts under 50 words, or with more than half of their words in repeated runs of three, fail the
    fixed limits and take no part in the estimates. The others are kept unless their distance is
    one that a fraction ``tail`` of normal documents would reach.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stats = stored(quality_stats(docs).withColumn("base_failed", failed), "text-statistics")
    far = chi_squared_quantile(1 - tail, len(SPREAD))
    judged = outlier_distances(stats.where("not base_failed")).withColumn("kept", F.col("distance") <= far)
    return judged.unionByName(stats.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))
