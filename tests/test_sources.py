"""Round trips for sources and sinks, each in a fresh temporary folder. Rows are made up."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from moodlens.operators import parse
from moodlens.sources import inputs, reference, storage


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_text_lines_round_trip(spark):
    root = _fresh()
    os.makedirs(f"{root}/day=1/part")
    lines = ["t\t1\tgood\t7", "t\t2\tbad", "t\t3\t好\t8"]
    with open(f"{root}/day=1/part/comments.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = inputs.read_lines(spark, root).withColumn("sent_at", F.lit(None).cast("timestamp"))
    good, bad = parse.parse_comments(raw)
    assert sorted((r.message_id, r.uid) for r in good.collect()) == [("1", "7"), ("3", "8")]
    assert [r.reason for r in bad.collect()] == ["too_few_fields"]


def test_line_ids_follow_paths_not_sizes(spark):
    root = _fresh()
    written = []
    for name, size in (("a", 50), ("b", 4000), ("c", 3), ("d", 900)):
        lines = [f"{name}{i}" for i in range(size)]
        written += lines
        with open(f"{root}/{name}.txt", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    rows = inputs.read_lines(spark, root).collect()
    assert len({r.record_id for r in rows}) == len(rows)
    assert [bytes(r.value).decode() for r in sorted(rows, key=lambda r: r.record_id)] == written


def test_sequence_file_round_trip(spark):
    root = _fresh()
    rows = [(1, bytearray("t\t1\tx\t9".encode())), (2, bytearray("t\t2\ty\t8".encode()))]
    spark.sparkContext.parallelize(rows, 2).saveAsSequenceFile(f"{root}/seq")
    got = inputs.read_sequence_lines(spark, f"{root}/seq")
    assert sorted((r.record_id, bytes(r.value)) for r in got.collect()) == [(1, b"t\t1\tx\t9"), (2, b"t\t2\ty\t8")]


def test_labelled_folder(spark):
    root = _fresh()
    for task, label, name, text in [("sentiment", "正面", "1.txt", "﻿好\r\n看"), ("news", "体育", "2.txt", "球")]:
        os.makedirs(f"{root}/corpus/{task}/{label}", exist_ok=True)
        with open(f"{root}/corpus/{task}/{label}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    docs = reference.read_labelled_folder(spark, f"{root}/corpus")
    got = sorted((r.task, r.label, r.text) for r in reference.labelled_corpus(docs).collect())
    assert got == [("news", "体育", "球"), ("sentiment", "正面", "好\n看")]


def test_versioned_tables(spark):
    root = _fresh()
    table = f"{root}/table"
    assert storage.read_latest(spark, table) is None
    storage.replace_table(spark.createDataFrame([(1,)], "x int"), table)
    storage.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert sorted(r.x for r in storage.read_latest(spark, table).collect()) == [2, 3]
    assert len(storage.complete_versions(spark, table)) == 2
    os.makedirs(f"{table}/v=99999999999999999999-incomplete")
    assert sorted(r.x for r in storage.read_latest(spark, table).collect()) == [2, 3]


def test_rerun_gives_same_store(spark, small_dir):
    from moodlens.plans import queries
    first = sorted(map(tuple, queries.load_post_store(spark, small_dir).collect()))
    second = sorted(map(tuple, queries.load_post_store(spark, small_dir).collect()))
    assert first == second


def test_order_report_header_and_quotes(spark):
    lines = spark.createDataFrame(
        [(0, "订单编号,收货地址,总金额,下单时间,订单状态"), (1, "'D1','台湾,海淀',10.5,'t',ok"),
         (2, "订单编号,收货地址,总金额,下单时间,订单状态"), (3, "'D2',\\N,-2,'t',ok"), (4, "'D3','台湾,海淀',\\N,'t',ok")],
        "line_no bigint, line string")
    header = reference.report_header(lines)
    got = {r.address: r.total_amount for r in reference.sum_by_address(reference.order_report(lines, header)).collect()}
    assert got == {"台湾,海淀": 10.5, None: -2.0}


def test_csv_inferred(spark):
    root = _fresh()
    with open(f"{root}/report.csv", "w", encoding="utf-8") as f:
        f.write("订单编号,收货地址,总金额\n'D1','北京',10.50\n'D2',\\N,-2\n")
    df = reference.read_csv_inferred(spark, f"{root}/report.csv")
    assert dict(df.dtypes)["总金额"] == "double"
    assert {r["订单编号"]: (r["收货地址"], r["总金额"]) for r in df.collect()} == {"D1": ("北京", 10.5),
                                                                                "D2": (None, -2.0)}
