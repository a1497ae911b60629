"""The corpus operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import language, linededup, mixing, neardup, neighbours, packing, quality, secrets, sharding, tokens, toxicity
from moodlens.sources.inputs import input_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids, by hash, is held out from training."""
    docs = input_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.fit_toxicity(docs, input_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    mixed = mixing.mix_sources(input_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts, in uniformly random order."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = input_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality.judge_quality(input_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    docs = input_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.round_trip(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of two words."""
    return neardup.near_duplicates(input_table(spark, data_dir, "documents"), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that stand earlier in the corpus, and those lines' numbers."""
    return linededup.drop_repeated_lines(input_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("deleted").alias("n_deleted"), "deleted", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest language of every document, and whether it is sure enough to keep it."""
    return language.identify_languages(input_table(spark, data_dir, "documents")).select(
        "doc_id", "language", "confidence", "text_language", F.col("accepted").alias("kept"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known forms, and the spans of all finds."""
    found = secrets.find_secrets(input_table(spark, data_dir, "documents"))

    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in secrets.FORMS]
    both = F.array_sort(F.concat("known", "random"), lambda a, b: F.when(a["start"] < b["start"], -1).when(
        a["start"] > b["start"], 1).otherwise(0))
    return found.select("doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(both).alias("spans"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = input_table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document go in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(input_table(spark, data_dir, "documents"), tokens.default_tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
