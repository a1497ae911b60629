"""Token tables and text features: word counts, vocabulary, term vectors and TF-IDF.

Documents are rows with an ``ARRAY<STRING>`` token column. Counting explodes tokens and
aggregates with map-side combining, so a hot topic or a very common word is reduced inside
each partition before it is shuffled. Joins of per-document terms with per-word statistics
are left to the planner: adaptive execution turns them into broadcast joins when the
measured word table is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.sources.storage import stored

HASH_WIDTH = 1 << 18


def explode_tokens(docs: DataFrame, tokens: str, *keep: str) -> DataFrame:
    """One row per token, ``word``, with the ``keep`` columns.

    ``explode_outer`` plus a null filter rather than ``explode``: the optimizer infers a
    non-empty-array filter from a plain ``explode`` and pushes it below the tokenizer's
    repartition, which would run the tokenizer twice.
    """
    return docs.select(*keep, F.explode_outer(tokens).alias("word")).where(F.col("word").isNotNull())


def topic_word_counts(docs: DataFrame, min_count: int = 2, topic: str = "topic",
                      tokens: str = "tokens") -> DataFrame:
    """Occurrences of each word per topic, keeping those seen at least ``min_count`` times."""
    words = explode_tokens(docs, tokens, topic).where(F.length("word") > 0)
    counts = words.groupBy(topic, "word").agg(F.count("*").alias("number"))
    return counts.where(F.col("number") >= F.lit(min_count))


def word_frequencies(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Word counts, most frequent first, ties by word."""
    words = explode_tokens(docs, tokens)
    return (words.groupBy("word").agg(F.count("*").alias("number"))
            .orderBy(F.col("number").desc(), F.col("word").asc()))


def dense_index(values: DataFrame, col: str, index_col: str = "idx") -> DataFrame:
    """Number the distinct values of ``col`` densely from 0 in value order.

    The values are range-partitioned and sorted; each partition numbers its rows locally and
    adds the total count of the partitions before it (a table of one row per partition).
    No step gathers the values into one task.
    """
    distinct = values.select(col).distinct()
    n_parts = max(values.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = (distinct.repartitionByRange(n_parts, col).sortWithinPartitions(col)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint() if values.sparkSession.sparkContext.getCheckpointDir() else ranged.cache()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    indexed = local.join(F.broadcast(offsets), "_part")
    return indexed.select(col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                          .cast("bigint").alias(index_col))


def build_vocabulary(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Every distinct token with a dense index 0..V-1."""
    return dense_index(explode_tokens(docs, tokens), "word")


def binary_term_vectors(docs: DataFrame, vocabulary: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """Per document: its distinct known terms in code-point order and their indexes."""
    terms = docs.select(key, F.explode_outer(F.array_distinct(tokens)).alias("word")).where(
        F.col("word").isNotNull())
    known = terms.join(vocabulary, "word", "inner")
    per_doc = known.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("word", "idx"))).alias("_t"))
    all_docs = docs.select(key).join(per_doc, key, "left")
    t = F.coalesce(F.col("_t"), F.array().cast("array<struct<word:string,idx:bigint>>"))
    return all_docs.select(key, F.transform(t, lambda s: s["word"]).alias("terms"),
                           F.transform(t, lambda s: s["idx"]).alias("idx"))


def hashed_term_frequencies(docs: DataFrame, key: str, tokens: str = "tokens",
                            width: int = HASH_WIDTH) -> DataFrame:
    """Per document: distinct hashed slots in ascending order and the token count per slot.

    The slot is ``pmod(hash(word), width)`` with Spark's ``hash`` function, whose slots differ from
    those of MLlib's HashingTF. Computed per row without a shuffle.
    """
    slots = F.transform(F.col(tokens), lambda t: F.pmod(F.hash(t), F.lit(width)).cast("int"))
    staged = docs.select(key, slots.alias("_slots"))
    distinct = F.array_sort(F.array_distinct("_slots"))
    counts = F.transform(distinct, lambda s: F.size(F.filter("_slots", lambda x: x == s)).cast("bigint"))
    return staged.select(key, distinct.alias("slots"), counts.alias("counts"))


def term_frequencies(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """(key, word, tf) for every word present in a document."""
    words = explode_tokens(docs, tokens, key)
    return words.groupBy(key, "word").agg(F.count("*").alias("tf"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """(word, df): the number of documents holding each word."""
    return tf.groupBy("word").agg(F.count("*").alias("df"))


def idf_expr(n_docs: int, df_col):
    return F.log((F.lit(n_docs) + 1).cast("double") / (df_col + 1).cast("double"))


def tf_idf(docs: DataFrame, key: str, tokens: str = "tokens") -> tuple[DataFrame, int, DataFrame]:
    """(weights, N, document frequencies) with idf = ln((N + 1) / (df + 1)).

    Weights are ``(key, word, tf, idf, weight)`` with weight = tf × idf. The counts are stored first:
    the texts are then cut into words once, and Spark can split a very common word in the join.
    """
    n_docs = docs.count()
    tf = stored(term_frequencies(docs, key, tokens), "term-counts")
    dfs = stored(document_frequencies(tf), "document-counts")
    weights = tf.join(dfs, "word").select(
        key, "word", "tf", idf_expr(n_docs, F.col("df")).alias("idf"))
    weights = weights.withColumn("weight", F.col("tf") * F.col("idf"))
    return weights, n_docs, dfs


def score_with_idf(docs: DataFrame, key: str, n_docs: int, dfs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Weight new documents with fitted document frequencies; unseen words have df = 0."""
    tf = stored(term_frequencies(docs, key, tokens), "term-counts")
    joined = tf.join(dfs, "word", "left")
    weight = F.col("tf") * idf_expr(n_docs, F.coalesce(F.col("df"), F.lit(0)))
    return joined.select(key, "word", "tf", weight.alias("weight"))


def feature_summary(weights: DataFrame, n_docs: int) -> DataFrame:
    """One row: documents, distinct words, non-zero entries and the weight range."""
    return weights.agg(
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        F.count_distinct("word").alias("n_terms"),
        F.count("*").alias("n_entries"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )
