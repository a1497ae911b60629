"""Profile corrections: the user store with the profile edit log applied, by edit kind or
as a whole, plus the cell listing and the relational export of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators import corrections
from moodlens.operators.parse import USER_VALUE_COLUMNS
from moodlens.plans import inputs
from moodlens.session import work_path
from moodlens.sources.inputs import input_table
from moodlens.sources.jdbc import jdbc_append
from moodlens.sources.storage import append_rows, replace_table, write_version

VALUES = list(USER_VALUE_COLUMNS)
STORE_COLUMNS = ["uid", *VALUES]


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.user_store(spark, data_dir).select(*STORE_COLUMNS)


def _edits(spark: SparkSession, data_dir: str, op: str | None = None) -> DataFrame:
    edits = input_table(spark, data_dir, "user_edits")
    return edits if op is None else edits.where(F.col("op") == F.lit(op))


def apply_user_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge job: apply the whole edit log in edit_id order and write the new store version.

    Rejected edits (on absent uids, changing nothing) are written to their own table.
    """
    merged, rejected = corrections.apply_edits(_base(spark, data_dir), _edits(spark, data_dir), "uid", VALUES)
    write_version(rejected, work_path(spark, "quarantine", "user_edits"))
    return replace_table(merged, work_path(spark, "stores", "users_edited"))


def apply_user_edits_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged user store computed without writing it."""
    return corrections.apply_edits(_base(spark, data_dir), _edits(spark, data_dir), "uid", VALUES)[0]


def rejected_user_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that name an absent uid and change nothing."""
    return corrections.apply_edits(_base(spark, data_dir), _edits(spark, data_dir), "uid", VALUES)[1]


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store with the given columns of 'put' edits written by uid, adding missing rows."""
    return corrections.upsert_rows(_base(spark, data_dir), _edits(spark, data_dir, "put"), "uid", VALUES)


def append_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store plus every 'insert' edit as a row, without key checks."""
    base = _base(spark, data_dir).select(F.lit(None).cast("bigint").alias("edit_id"), *STORE_COLUMNS)
    added = _edits(spark, data_dir, "insert").select("edit_id", *STORE_COLUMNS)
    return corrections.append_rows(base, added)


def replace_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles overwritten by their latest 'update' edit, nulls included."""
    return corrections.replace_rows(_base(spark, data_dir), _edits(spark, data_dir, "update"), "uid", VALUES)


def patch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles with the non-null columns of 'update_selective' edits written."""
    return corrections.patch_rows(_base(spark, data_dir), _edits(spark, data_dir, "update_selective"), "uid", VALUES)


def delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles not named by a 'delete' edit."""
    kept = corrections.delete_rows(_base(spark, data_dir), _edits(spark, data_dir, "delete"), "uid")
    return kept.select("uid", "name", "location")


def clear_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles with the columns named by 'delete_columns' edits nulled."""
    return corrections.clear_columns(_base(spark, data_dir), _edits(spark, data_dir, "delete_columns"), "uid", VALUES)


def user_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles as (uid, column, value) cells without nulls."""
    return corrections.to_cells(_base(spark, data_dir), "uid", VALUES)


def export_store_tables(spark: SparkSession, data_dir: str, url: str | None = None,
                        table: str = "profiles", properties: dict | None = None) -> DataFrame:
    """Append the user store's rows to a relational table and return the rows written.

    With a JDBC ``url`` the rows go to that database in write batches; without one they are
    appended to a Parquet export table below the checkpoint folder.
    """
    rows = _base(spark, data_dir)
    if url:
        jdbc_append(rows, url, table, properties)
    else:
        append_rows(rows, work_path(spark, "exports", table))
    return rows
