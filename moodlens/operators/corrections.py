"""Table corrections as batch operators: a base table and a table of changes give a new
table. Changes are reduced per key with grouped aggregates (map-side combined) before they
meet the base in one join, so a key with many changes never meets the base many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDIT_OPS = ("put", "update_selective", "update", "insert", "delete", "delete_columns")


def _latest_non_null(col: str, order: str = "edit_id") -> Column:
    """The value from the change with the largest ``order`` that gives a non-null value."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def upsert_rows(base: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Write the given (non-null) columns by key; keys missing from base are added."""
    reduced = changes.groupBy(key).agg(*[_latest_non_null(c).alias(f"_new_{c}") for c in columns])
    joined = base.select(key, *columns).join(reduced, key, "full")
    return joined.select(key, *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in columns])


def patch_rows(base: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite only non-null changed columns of rows present in base."""
    reduced = changes.groupBy(key).agg(*[_latest_non_null(c).alias(f"_new_{c}") for c in columns])
    joined = base.select(key, *columns).join(reduced, key, "left")
    return joined.select(key, *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in columns])


def replace_rows(base: DataFrame, changes: DataFrame, key: str, columns: list[str],
                 order: str = "edit_id") -> DataFrame:
    """Overwrite all columns, nulls included, from the latest change of each base key."""
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_new"))
    joined = base.select(key, *columns).join(latest, key, "left")
    matched = F.col("_new").isNotNull()
    return joined.select(key, *[F.when(matched, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                                for c in columns])


def append_rows(base: DataFrame, rows: DataFrame) -> DataFrame:
    """All base rows plus all given rows; missing columns are null, keys are not checked."""
    return base.unionByName(rows, allowMissingColumns=True)


def delete_rows(base: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Base rows whose key is not among ``keys``."""
    return base.join(keys.select(key).distinct(), key, "left_anti")


def clear_columns(base: DataFrame, changes: DataFrame, key: str, columns: list[str],
                  names_col: str = "cleared") -> DataFrame:
    """Null the named columns of chosen rows; unknown names are ignored."""
    named = changes.select(key, F.explode(names_col).alias("_name"))
    flags = named.groupBy(key).agg(*[F.max(F.col("_name") == F.lit(c)).alias(f"_clear_{c}") for c in columns])
    joined = base.select(key, *columns).join(flags, key, "left")
    return joined.select(key, *[F.when(F.coalesce(F.col(f"_clear_{c}"), F.lit(False)), F.lit(None))
                                .otherwise(F.col(c)).alias(c) for c in columns])


def to_cells(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(key, column, value as text) for every non-null value."""
    as_text = df.select(key, *[F.col(c).cast("string").alias(c) for c in columns])
    cells = as_text.unpivot([key], list(columns), "column", "value")
    return cells.where(F.col("value").isNotNull())


# Edits are ordered within chunks of this many consecutive edit ids; a uid with a huge
# share of the log is then split over many tasks instead of one.
EDIT_CHUNK = 1 << 20


def _existence_before(edits: DataFrame, present: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """Each edit with ``_before``: whether its key's row exists just before it.

    Existence changes only at put and insert (created) and delete (removed). The log is cut
    into chunks of ``chunk_size`` consecutive edit ids. A per-(key, chunk) summary holds the
    existence at the chunk's end; a running ``last`` over those few summary rows gives each
    chunk's existence on entry; a running ``last`` inside each (key, chunk) gives the rest.
    Every window is bounded by the chunk size or by the number of chunks, not by the key's
    share of the log.
    """
    op = F.col("op")
    sets = F.when(op.isin("put", "insert"), F.lit(True)).when(op == "delete", F.lit(False))
    staged = edits.withColumn("_sets", sets).withColumn("_chunk", F.floor(F.col("edit_id") / F.lit(chunk_size)))
    ends = (staged.where(F.col("_sets").isNotNull()).groupBy(key, "_chunk")
            .agg(F.max_by("_sets", "edit_id").alias("_end")))
    chunks = staged.select(key, "_chunk").distinct().join(ends, [key, "_chunk"], "left")
    entry_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    entry = chunks.select(key, "_chunk", F.last("_end", ignorenulls=True).over(entry_w).alias("_entry"))
    inner_w = Window.partitionBy(key, "_chunk").orderBy("edit_id").rowsBetween(Window.unboundedPreceding, -1)
    # The base table meets the few chunk rows of a key, not its edits.
    entry = entry.join(present, key, "left")
    return (staged.join(entry, [key, "_chunk"], "left")
            .withColumn("_prev", F.last("_sets", ignorenulls=True).over(inner_w))
            .withColumn("_before", F.coalesce(F.col("_prev"), F.col("_entry"), F.col("_in_base"), F.lit(False)))
            .withColumn("_after", F.coalesce(F.col("_sets"), F.col("_before"))))


def apply_edits(base: DataFrame, edits: DataFrame, key: str, columns: list[str],
                chunk_size: int = EDIT_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Apply a change log in ``edit_id`` order to a keyed table.

    Returns ``(new table, rejected edits)``. put writes its non-null columns and creates a
    missing row; update_selective writes non-null columns of an existing row; update writes
    all columns of an existing row; insert creates a missing row; delete removes the row;
    delete_columns nulls the named columns of an existing row. Once each edit knows whether
    its row existed before it, every edit either writes a column or not, and each column's
    final value is the one written by the latest writing edit (a grouped ``max_by``), else
    the base value. Edits on absent rows that change nothing are rejected.
    """
    present = base.select(key, F.lit(True).alias("_in_base"))
    staged = _existence_before(edits, present, key, chunk_size)
    op = F.col("op")
    before = F.col("_before")
    creates = op.isin("put", "insert") & ~before
    cleared = F.coalesce(F.col("cleared"), F.array().cast("array<string>"))

    def writes(c: str) -> Column:
        value = F.col(c)
        return (creates
                | ((op == "put") & before & value.isNotNull())
                | ((op == "update_selective") & before & value.isNotNull())
                | ((op == "update") & before)
                | ((op == "delete_columns") & before & F.array_contains(cleared, c)))

    def written(c: str) -> Column:
        return F.when(op == "delete_columns", F.lit(None)).otherwise(F.col(c))

    rejected = staged.where(~before & ~op.isin("put", "insert")).select("edit_id", key, "op")
    last_state = F.max_by(F.col("_after"), F.col("edit_id")).alias("_exists")
    values = [F.max_by(F.struct(written(c).alias("v")), F.when(writes(c), F.col("edit_id"))).alias(f"_w_{c}")
              for c in columns]
    folded = staged.groupBy(key).agg(last_state, *values)
    joined = base.select(key, *columns).join(folded, key, "full")
    exists = F.coalesce(F.col("_exists"), F.lit(True))
    out = joined.where(exists).select(
        key, *[F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v")).otherwise(F.col(c)).alias(c)
               for c in columns])
    return out, rejected
