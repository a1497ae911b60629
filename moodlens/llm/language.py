"""Language of a text from all evidence at hand, by Bayes' rule.

Three kinds of evidence are combined: how likely the text's letter groups are in each language,
which language its markup declares, and which languages its host and address suffix publish in.
The last two are counted from the first text-only guesses, by grouped aggregation over the corpus.
A text in none of the known languages still has a likeliest one, so it is also held against how
likely texts of that language usually are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import stored

# Training texts of each language.
TRAIN_ROWS = 1000
SLOTS = 1 << 15
# Letter groups overlap, so each counts as a fraction of an independent observation.
GROUP_WEIGHT = 0.2
HOST_WEIGHT, SUFFIX_WEIGHT = 20.0, 100.0
LEAST_CONFIDENCE = 0.5
# Standard deviations that a text's mean likelihood may lie below that of its language. Each passage of
# so many letter groups counts by its own likeliest language, as a text may quote another one.
FARTHEST, PASSAGE = 10.0, 100
# Texts differ by at least so much, also where the few or similar ones of a language do not show it.
LEAST_SPREAD = 0.1


class LanguageModel(NamedTuple):
    """Languages in order, and for each of them the log probability of every slot (a column of ``table``).

    ``usual`` is the middle of its texts' mean log probabilities, ``spread`` their standard deviation
    from text to text, and ``noise`` that of single letter groups within a text.
    """

    languages: list[str]
    table: np.ndarray
    usual: list[float]
    spread: list[float]
    noise: list[float]


def declared_language(html) -> F.Column:
    """The language that a page's html element declares, without its region; null if none."""
    code = F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    return F.lower(F.nullif(code, F.lit("")))


def host(url) -> F.Column:
    return F.lower(F.nullif(F.regexp_extract(url, r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def suffix(host_name) -> F.Column:
    """The last label of a host name; null where it has one label only."""
    return F.nullif(F.regexp_extract(host_name, r"\.([^.]+)$", 1), F.lit(""))


def letter_groups(text: str | None) -> np.ndarray:
    """Slots of the text's groups of three bytes, letters in lower case and all else as one blank."""
    clean = " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) if text else ""
    b = np.frombuffer(f" {clean} ".encode() if clean else b"", np.uint8).astype(np.uint32)
    return ((b[:-2] * 961 + b[1:-1]) * 961 + b[2:]) * np.uint32(2654435761) >> np.uint32(17)


def train(texts: list[str], slots: int = SLOTS) -> tuple[np.ndarray, float, float, float]:
    """Log probabilities of one language's slots, and its ``usual``, ``spread`` and ``noise``.

    Each text is measured against the others only, as new texts will be.
    """
    groups = [g for g in map(letter_groups, texts) if len(g)]
    counts = np.full(slots, 0.5)
    for g in groups:
        counts += np.bincount(g, minlength=slots)
    total, means, variances = counts.sum(), [], []
    for g in groups:
        _, where, own = np.unique(g, return_inverse=True, return_counts=True)
        each = np.log((counts[g] - own[where]) / (total - len(g)))
        means.append(each.mean())
        variances.append(each.var())
    if not groups:
        return np.log(counts / total), -np.log(slots), 0.0, 0.0
    usual = np.median(means)
    return np.log(counts / total), usual, 1.4826 * np.median(np.abs(means - usual)), np.median(variances) ** 0.5


def fit_language_model(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Train on about ``train_rows`` random documents of each declared language, or all if it has fewer."""
    known = docs.where("declared is not null and text is not null").select("text", "declared")
    sizes = {r["declared"]: r["count"] for r in known.groupBy("declared").count().collect()}
    if not sizes:
        return LanguageModel(["und"], np.zeros((SLOTS, 1)), [0.0], [0.0], [0.0])

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        table, *values = train(texts["text"].tolist())
        return pd.DataFrame([[texts["declared"].iloc[0], table.tobytes(), *map(float, values)]],
                            columns=["language", "table", "usual", "spread", "noise"])

    sample = known.sampleBy("declared", {lang: min(1.0, train_rows / n) for lang, n in sizes.items()}, seed=11)
    rows = sorted(sample.groupBy("declared").applyInPandas(
        fit, "language string, table binary, usual double, spread double, noise double").collect())
    names, tables, *values = map(list, zip(*rows))
    return LanguageModel(names, np.column_stack([np.frombuffer(t) for t in tables]), *values)


def identify_languages(docs: DataFrame, model: LanguageModel | None = None,
                       declared: str = "lang", host_name: str = "source") -> DataFrame:
    """``doc_id, text_key, language, confidence, text_language, accepted`` for each row of ``docs``.

    ``declared`` and ``host_name`` name the columns with the declared language and the host; either
    may be null. A text is accepted if it has letters, the likeliest language has a probability of at
    least one half, and its letter groups are about as likely as in that language's texts. Null and empty texts have no language and are not accepted.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", F.lower(F.col(declared)).alias("declared"),
                       F.col(host_name).cast("string").alias("host"))
    model = model or fit_language_model(rows)
    languages = model.languages
    shared = docs.sparkSession.sparkContext.broadcast(model.table.astype(np.float32))

    @F.pandas_udf("likelihood array<double>, mean double, size double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if n := len(groups := letter_groups(text)):
                passages = np.add.reduceat(shared.value[groups], np.arange(0, n, PASSAGE), axis=0, dtype=np.float64)
                out.append((passages.sum(axis=0) * GROUP_WEIGHT, passages.max(axis=1).sum() / n, n * GROUP_WEIGHT))
            else:
                out.append((None, None, None))
        return pd.DataFrame(out, columns=["likelihood", "mean", "size"])

    def best(scores) -> F.Column:
        return F.array_position(scores, F.array_max(scores)).cast("int") - 1

    guessed = rows.withColumn("m", measured("text")).withColumn("suffix", suffix(F.col("host"))).select(
        "doc_id", "text_key", "declared", "host", "suffix", "m.*")
    guessed = stored(guessed.withColumn("guess", best(F.col("likelihood"))), "text-languages")

    def counts(*keys: str) -> DataFrame:
        each = [F.count(F.when(F.col("guess") == i, 1)).cast("double") for i in range(len(languages))]
        return guessed.where("guess is not null").groupBy(*keys).agg(F.array(*each).alias("n"))

    def smoothed(n, above, weight: float) -> F.Column:
        total = F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(n, above, lambda x, p: (x + p * weight) / (total + weight))

    overall = counts().first()
    overall = np.array(overall["n"] if overall else [0.0] * len(languages)) + 1.0
    overall = F.array(*[F.lit(float(p)) for p in overall / overall.sum()])
    by_suffix = counts("suffix").select(F.col("suffix").alias("_suffix"), smoothed(F.col("n"), overall, SUFFIX_WEIGHT).alias("above"))
    by_host = stored(counts("host", "suffix").join(by_suffix, F.col("suffix").eqNullSafe(F.col("_suffix"))).select(
        F.col("host").alias("_host"), smoothed(F.col("n"), F.col("above"), HOST_WEIGHT).alias("prior")), "host-languages")
    # How often texts of each language declare a value: the counts of the value over those of the language.
    said = stored(counts("declared").where("declared is not null").select(F.col("declared").alias("_declared"), "n"), "declared")
    total = said.agg(*[F.sum(F.col("n")[i]).alias(str(i)) for i in range(len(languages))]).first()
    total = F.array(*[F.lit(float(n or 0) + 1.0) for n in total])
    said = said.select("_declared", F.zip_with("n", total, lambda n, t: (n + 0.01) / t).alias("says"))

    flat = F.array(*[F.lit(1.0)] * len(languages))
    fused = (guessed.join(by_host, F.col("host").eqNullSafe(F.col("_host")), "left")
             .join(said, F.col("declared") == F.col("_declared"), "left"))
    evidence = F.zip_with(F.zip_with("likelihood", F.coalesce("prior", overall), lambda l, p: l + F.log(p)),
                          F.coalesce("says", flat), lambda l, p: l + F.log(p))
    fused = fused.withColumn("score", evidence).withColumn("top", F.array_max("score"))
    confidence = 1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    fused = fused.withColumn("best", best(F.col("score")))
    usual, spread, noise = (F.get(F.array(*map(F.lit, v)), F.col("best")) for v in (model.usual, model.spread, model.noise))
    lowest = usual - FARTHEST * F.sqrt(LEAST_SPREAD ** 2 + spread * spread + noise * noise / F.col("size"))
    familiar = F.col("mean") >= lowest
    names = F.array(*map(F.lit, languages))
    return fused.select("doc_id", "text_key", F.get(names, F.col("best")).alias("language"),
                        confidence.alias("confidence"), F.get(names, F.col("guess")).alias("text_language"),
                        F.coalesce((confidence >= LEAST_CONFIDENCE) & familiar, F.lit(False)).alias("accepted"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is accepted."""
    found = identify_languages(docs).where("not accepted").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
    rejected = stored(found.distinct(), "unidentified")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(rejected, same, "left_anti")
