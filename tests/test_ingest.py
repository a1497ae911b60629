"""The daily post load against plain Python, in one load and in several."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from moodlens.plans import queries
from moodlens.plans.ingest import incremental_post_load, ingested_posts
from moodlens.sources.storage import complete_versions


def _expected(spark, folder: str) -> dict:
    accepted = {r["record_id"]: r["message_id"] for r in queries.parse_posts(spark, folder).select("record_id", "message_id").collect()}
    days = defaultdict(list)
    for r in pq.read_table(f"{folder}/post_records.parquet", columns=["record_id", "fetched_at"]).to_pylist():
        days[r["fetched_at"].astimezone(timezone.utc).date()].append(r["record_id"])
    store, log = {}, {}
    for day in sorted(days):
        good = [i for i in days[day] if i in accepted]
        newest = defaultdict(int)
        for i in good:
            newest[accepted[i]] = max(newest[accepted[i]], i)
        log[day] = (len(good), len(days[day]) - len(good), sum(m not in store for m in newest),
                    sum(m in store and i > store[m] for m, i in newest.items()))
        store.update({m: max(i, store.get(m, i)) for m, i in newest.items()})
    return log


@pytest.mark.parametrize("loads", [1, 3])
def test_loads_add_up_to_the_store(spark, small_dir, loads):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/posts"
    expected = _expected(spark, small_dir)
    days = sorted(expected)
    for i in range(1, loads):
        incremental_post_load(spark, small_dir, until=days[i * len(days) // loads], root=root)
    rows = incremental_post_load(spark, small_dir, root=root).collect()
    assert len(rows) == len(days) and {r["day"]: tuple(r)[1:] for r in rows} == expected

    versions = complete_versions(spark, root)
    store, whole = ingested_posts(spark, small_dir, root=root), queries.load_post_store(spark, small_dir)
    assert store.select(*whole.columns).exceptAll(whole).isEmpty() and store.count() == whole.count()
    assert sum(r["new_posts"] for r in rows) == store.count()
    # Loading again changes nothing.
    assert sorted(incremental_post_load(spark, small_dir, root=root).collect()) == sorted(rows)
    assert complete_versions(spark, root) == versions


def test_a_small_day_leaves_other_ranges_as_they_are(spark, small_dir):
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    records = pq.read_table(f"{small_dir}/post_records.parquet")
    day = pa.array([datetime(2031, 1, 1, tzinfo=timezone.utc)], records.schema.field("fetched_at").type)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a few files, though the table is small
    try:
        pq.write_table(records, f"{folder}/post_records.parquet")
        incremental_post_load(spark, folder, root=root, range_rows=20)
        before = {r["folder"]: r["low"] for r in _ranges(spark, root)}
        # The same post is crawled again on a later day.
        good = queries.parse_posts(spark, folder).orderBy("record_id").first()
        again = records.filter(pc.equal(records["record_id"], good["record_id"])).slice(0, 1)
        again = again.set_column(again.schema.get_field_index("record_id"), "record_id", pa.array([10 ** 9], records.schema.field("record_id").type))
        again = again.set_column(again.schema.get_field_index("fetched_at"), records.schema.field("fetched_at"), day)
        pq.write_table(pa.concat_tables([records, again]), f"{folder}/post_records.parquet")
        spark.catalog.refreshByPath(f"{folder}/post_records.parquet")
        log = incremental_post_load(spark, folder, root=root, range_rows=20)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tuple(log.orderBy("day").collect()[-1])[1:] == (1, 0, 0, 1)
    after = {r["folder"]: r["low"] for r in _ranges(spark, root)}
    assert len(set(before.values())) > 3
    assert {low for folder, low in before.items() if folder not in after} == {max(low for low in before.values() if low <= good["message_id"])}
    found = ingested_posts(spark, folder, [good["message_id"], "no such post"], root)
    assert [r["record_id"] for r in found.collect()] == [10 ** 9]
    read = {low for folder, low in after.items() if any(folder in file for file in found.inputFiles())}
    assert len(read) <= 2 < len(set(after.values()))
    whole = queries.load_post_store(spark, folder)
    assert sorted(ingested_posts(spark, folder, root=root).collect()) == sorted(whole.collect())


def _ranges(spark, root):
    return spark.read.parquet(f"{root}/{complete_versions(spark, root)[-1]}/ranges").collect()
