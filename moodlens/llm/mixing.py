"""Mix sources to target weights by repeating or thinning their documents.

Token totals per source give a repetition rate for each source. A document is then taken
floor(rate) times, plus once more with a probability equal to the fraction, decided by a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import stored, unit_hash, word_count
from moodlens.operators.words import dense_index

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEEDS = 32


def source_rates(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its size in words, target size and repetition rate.

    Sources in code-point order, null last, weigh ``weights`` in turn. The targets share the size
    of the whole corpus by weight. None exceeds ``max_repeats`` times its source's size; what is
    above goes to the other sources by weight.
    """
    totals = stored(docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size")), "source-sizes")
    order = dense_index(totals.where("source is not null"), "source").withColumnRenamed("source", "_named")
    last = totals.where("source is not null").count()
    turn = F.coalesce("idx", F.lit(last)) % len(weights)
    sources = stored(totals.join(order, F.col("source") == F.col("_named"), "left").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight")),
        "source-weights")

    limit = F.col("source_size") * max_repeats
    size, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, full = (size or 0) / (weight or 1), 0
    while True:
        above = limit < F.col("weight") * share
        row = sources.agg(F.count(F.when(above, 1)).alias("n"), F.sum(F.when(above, limit)).alias("size"),
                          F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if row["n"] == full or not row["weight"]:
            break
        full, share = row["n"], (size - row["size"]) / row["weight"]
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(float(share)))
    return sources.withColumn("target", target).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seeds: int = SEEDS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times to take each row.

    Each source uses the one of ``seeds`` hash seeds whose draws come nearest to its target, so
    that a source of few documents is not left far off by chance. The same rows always give the
    same copies. Null texts have size 0; columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    docs = docs.select(*names)
    rates = stored(source_rates(docs, weights, max_repeats).withColumnRenamed("source", "_source"), "source-rates")

    def with_rates(table: DataFrame) -> DataFrame:
        sized = docs.withColumn("size", word_count("text")).withColumn("_key", F.xxhash64("doc_id", "text"))
        return sized.join(table, F.col("source").eqNullSafe(F.col("_source")))

    extra = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(unit_hash("_key", F.lit(s)) < extra, F.col("size")).otherwise(0)).alias(f"_{s}")
             for s in range(seeds)]
    off = [F.struct(F.abs(F.col(f"_{s}") - F.col("wanted")), F.lit(s).alias("seed")) for s in range(seeds)]
    best = (with_rates(rates).groupBy("_source").agg(F.max(extra * F.col("source_size")).alias("wanted"), *drawn)
            .select(F.col("_source").alias("_of"), F.array_min(F.array(*off))["seed"].alias("_seed")))
    chosen = stored(rates.join(best, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"), "source-seeds")
    copies = F.floor("rate") + F.when(unit_hash("_key", "_seed") < extra, 1).otherwise(0)
    return with_rates(chosen).select(*names, "size", "source_size", "target", copies.cast("int").alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.expr("array_repeat(0, copies)"))).drop("_copy")
