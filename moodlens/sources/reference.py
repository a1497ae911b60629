"""Reference inputs: the stop-word file, the labelled training corpus and the order report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.fields import trim_control


def stop_word_list(stop_words: DataFrame, line_col: str = "line") -> DataFrame:
    """Clean stop words: drop a byte-order mark, trim, drop blank lines, one row per word."""
    word = trim_control(F.regexp_replace(F.col(line_col), "^\ufeff", ""))
    return stop_words.select(word.alias("word")).where(F.length("word") > 0).distinct()


def labelled_corpus(texts: DataFrame) -> DataFrame:
    """Training documents with ``task`` (the folder above) and ``label`` (the file's folder).

    Paths look like ``corpus/<task>/<label>/<id>.txt``. The text loses a leading byte-order
    mark and has CR LF and lone CR turned into LF.
    """
    parts = F.split(F.col("path"), "/")
    text = F.regexp_replace(F.regexp_replace(F.col("text"), "^\ufeff", ""), "\r\n?", "\n")
    return texts.select(
        "doc_id",
        F.get(parts, F.size(parts) - 3).alias("task"),
        F.element_at(parts, -2).alias("label"),
        text.alias("text"),
    )


def read_labelled_folder(spark, root: str) -> DataFrame:
    """Read a folder tree of text files into ``(doc_id, path, text)``, one row per file, paths relative to ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    below = F.substring_index(F.col("_metadata.file_path"), f"{full.rstrip('/')}/", -1)
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(
        below.alias("path"), F.col("value").alias("text"))
    return files.select(F.xxhash64("path").alias("doc_id"), "path", "text")


# The order report's conventions: comma separator, ' as quote, \N as null.
ORDER_CSV_OPTIONS = {"sep": ",", "quote": "'", "nullValue": "\\N", "mode": "PERMISSIVE"}


def read_csv_inferred(spark, path: str) -> DataFrame:
    """Read report CSV files with a header, ' quotes, \\N nulls and inferred column types.

    Type inference reads the data twice; for large reports prefer ``order_report`` with an
    explicit layout.
    """
    return spark.read.csv(path, header=True, inferSchema=True, quote="'", nullValue="\\N")


def order_report(lines: DataFrame, header: list[str]) -> DataFrame:
    """Parse CSV report lines (``line_no``, ``line``) with the given header.

    Lines equal to the header line (the first line and repeats where report files were
    concatenated) are skipped. Every column is read as text.
    """
    header_line = ",".join(header)
    schema = ", ".join(f"`_c{i}` STRING" for i in range(len(header)))
    body = lines.where(F.col("line") != F.lit(header_line))
    parsed = body.select("line_no", F.from_csv(F.col("line"), schema, ORDER_CSV_OPTIONS).alias("r"))
    return parsed.select("line_no", *[F.col(f"r._c{i}").alias(name) for i, name in enumerate(header)])


def report_header(lines: DataFrame) -> list[str]:
    """Column names from the report's first line."""
    first = lines.orderBy("line_no").select("line").first()
    if first is None:
        return []
    return [name.strip().strip("'") for name in first.line.lstrip("\ufeff").split(",")]


def sum_by_address(orders: DataFrame, address: str = "收货地址", amount: str = "总金额") -> DataFrame:
    """Total amount per delivery address; null addresses form one group."""
    return orders.groupBy(F.col(address).alias("address")).agg(
        F.sum(F.col(amount).try_cast("double")).alias("total_amount"))
