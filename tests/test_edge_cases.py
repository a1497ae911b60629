"""Hand-made rows for the rules that define results: parsing modes, codes, location
combining, demographics, heat ranking, verdicts, paging, log payloads, stop rules and
table corrections. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moodlens.functions.codes import post_day, post_verdict, region_code, gender_code, sentiment_split
from moodlens.functions import segment
from moodlens.functions.segment import build_dictionary, remove_stop_tokens, segment_texts
from moodlens.operators import audience, corrections, parse, quality, ranking, words
from moodlens.streaming.feeds import log_payload

TAB = "\t"


def records(spark, lines, extra=None):
    rows = [(i + 1, line.encode("utf-8") if isinstance(line, str) else line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "record_id bigint, value binary")


def user_line(*fields):
    return TAB.join(fields)


def test_single_tab_and_tolerant_modes(spark):
    # A profile with an empty verified_reason (field 7): ten fields with one tab each.
    line = user_line("42", "name", "bio", "10", "20", "m", "true", "", "http://u/42", "北京")
    df = records(spark, [line])
    good, bad = parse.parse_users(df)
    assert [r.uid for r in good.collect()] == ["42"]
    good_t, bad_t = parse.parse_users(df, tolerant=True)
    assert good_t.count() == 0
    assert [r.reason for r in bad_t.collect()] == ["too_few_fields"]


def test_counts_accept_fractions_and_reject_junk(spark):
    def post(reposts):
        return TAB.join(["t", "1", "u", "c", "0", "0", "2020-01-01", "", "n", "url", "text", reposts, "0", "0"])
    df = records(spark, [post("484"), post("484.0"), post("x"), post("1.2万"), post(" 7 \r")])
    good, bad = parse.parse_posts(df)
    assert sorted(r.reposts for r in good.collect()) == [7, 484, 484]
    assert sorted(r.reason for r in bad.collect()) == ["bad_number", "bad_number"]


def test_reasons_and_trimming(spark):
    # Made-up comment records; the third holds deliberately invalid UTF-8 bytes.
    comments = ["topic \t 1\t text \t 9 \r", "only\ttwo", b"t\t1\t\xff\xfe\t9", "t\t1\ttext\twith\ttab"]
    df = spark.createDataFrame([(i + 1, None, v.encode() if isinstance(v, str) else v)
                                for i, v in enumerate(comments)], "record_id bigint, sent_at timestamp, value binary")
    good, bad = parse.parse_comments(df)
    rows = {r.record_id: r for r in good.collect()}
    assert (rows[1].topic, rows[1].message_id, rows[1].text, rows[1].uid) == ("topic", "1", "text", "9")
    assert rows[4].uid == "with"
    assert {r.record_id: r.reason for r in bad.collect()} == {2: "too_few_fields", 3: "bad_utf8"}


def test_verified_flag_rule(spark):
    base = ["7", "n", "b", "1", "2", "f", None, "r", "u", "上海"]
    lines = []
    for flag in ("TRUE", "False", "yes", ""):
        base[6] = flag
        lines.append(user_line(*base))
    good, bad = parse.parse_users(records(spark, lines))
    assert sorted(r.verified for r in good.collect()) == [False, True]
    assert [r.reason for r in bad.collect()] == ["bad_flag", "bad_flag"]


def test_region_and_gender_codes(spark):
    df = spark.createDataFrame([("北京", "m"), ("河南 郑州", "F"), ("海外", "n"), ("", None), (None, "M")],
                               "location string, gender string")
    got = [(r.r, r.g) for r in df.select(region_code(F.col("location")).alias("r"),
                                         gender_code(F.col("gender")).alias("g")).collect()]
    assert got == [(11, 0), (100, 1), (99, -1), (100, -1), (100, 0)]


@pytest.mark.parametrize("combine,expected", [("max", 3), ("sum", 5)])
def test_location_max_versus_sum(spark, combine, expected):
    users = spark.createDataFrame(
        [(f"u{i}", loc, "m", True, 1) for i, loc in enumerate(["其他", "其他", "火星", "火星", "火星", "北京"])],
        "uid string, location string, gender string, verified boolean, followers bigint")
    comments = spark.createDataFrame([(i, "t", "p", f"u{i}") for i in range(6)],
                                     "record_id bigint, topic string, message_id string, uid string")
    wide = audience.location_pivot(audience.location_counts(comments, users), combine).collect()[0]
    assert wide.c_11 == 1 and wide.c_100 == expected and wide.c_12 == 0 and wide.c_99 == 0
    mapped = audience.location_map(audience.location_pivot(audience.location_counts(comments, users), combine))
    assert mapped.count() == 34


def test_word_counts_threshold(spark):
    docs = spark.createDataFrame([("t", ["好", "好"]), ("t", ["差"]), ("t", []), ("t", [])],
                                 "topic string, tokens array<string>")
    assert [(r.word, r.number) for r in words.topic_word_counts(docs, 2).collect()] == [("好", 2)]
    assert sorted((r.word, r.number) for r in words.topic_word_counts(docs, 1).collect()) == [("好", 2), ("差", 1)]


def test_demographics_rules(spark):
    df = spark.createDataFrame([("t", "m", "true"), ("t", "F", "FALSE"), ("t", "n", "")],
                               "topic string, gender string, verified string")
    r = audience.commenter_demographics(df).collect()[0]
    assert (r.total, r.male, r.female, r.verified, r.unverified) == (3, 1, 1, 1, 1)
    s = audience.demographic_shares(audience.commenter_demographics(df)).collect()[0]
    assert (s.male_pct, s.female_pct, s.verified_pct, s.unverified_pct) == (50.0, 50.0, 50.0, 50.0)


def test_heat_ranking(spark):
    posts = spark.createDataFrame([("a", 1, 10, 0, 5), ("b", 2, 0, 10, 5), ("c", 3, 5, 5, 5)],
                                  "message_id string, record_id bigint, reposts bigint, n_comments bigint, likes bigint")
    got = {r.message_id: (round(r.weight, 12), r.id) for r in ranking.hot_posts(posts).collect()}
    assert got == {"a": (0.6, 0), "b": (0.4, 2), "c": (0.5, 1)}


def test_verdict_rule(spark):
    df = spark.createDataFrame([(0.6, "负面"), (0.61, "负面"), (0.0, "正面")], "p double, l string")
    assert [r.v for r in df.select(post_verdict(F.col("p"), F.col("l")).alias("v")).collect()] == ["负面", "正面", "正面"]


def test_sentiment_split_sums_to_one(spark):
    df = spark.createDataFrame([(2 / 3,), (0.03125,), (1.0,), (0.0,)], "p double")
    pos, neg = sentiment_split(F.col("p"))
    rows = df.select(pos.alias("a"), neg.alias("b")).collect()
    assert [r.a for r in rows] == [Decimal("0.6667"), Decimal("0.0313"), Decimal("1.0000"), Decimal("0.0000")]
    assert all(r.a + r.b == Decimal(1) for r in rows)


def test_key_collisions(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("12", "3"), ("5", "6")], "message_id string, uid string")
    got = [tuple(r) for r in quality.key_collisions(df).collect()]
    assert got == [("123", "1", "23", "12", "3")]


def test_post_day_and_time_bounds(spark):
    df = spark.createDataFrame([("2020-09-09",), ("2020-09-09 10:00:00",), ("2020/07/01 08:30",), ("2020-02-30",),
                                ("07月01日 10:00",), ("刚刚",), ("",), ("2020-07-01 24:00",), ("2020-07-01  10:00",)],
                               "create_time string")
    days = [r.d for r in df.select(post_day(F.col("create_time")).alias("d")).collect()]
    assert [str(d) if d else None for d in days] == ["2020-09-09", "2020-09-09", "2020-07-01", None, None, None,
                                                     None, None, None]
    from moodlens.operators.reports import filter_time
    kept = [r.create_time for r in filter_time(df, None, "2020-09-09").collect()]
    assert "2020-09-09" in kept and "2020-09-09 10:00:00" not in kept


def test_paging_clamps(spark):
    df = spark.range(31).select(F.format_string("%03d", "id").alias("message_id"))
    for page in (3, 9):
        rows = ranking.paginate(df, ["message_id"], page, 15).collect()
        assert len(rows) == 1
        assert (rows[0].page_num, rows[0].pages, rows[0].first_row, rows[0].last_row) == (3, 3, 31, 31)
    assert ranking.paginate(df, ["message_id"], -4, 15).collect()[0].page_num == 1
    assert ranking.paginate(df.limit(0), ["message_id"], 1, 15).count() == 0


def test_log_payload(spark):
    df = spark.createDataFrame([("a>>> b ",), ("a>>>b>>>c",), ("\ta",), ("a>>>",), ("",)], "v string")
    assert [r.p for r in df.select(log_payload(F.col("v")).alias("p")).collect()] == ["b", "b", "\ta", "", ""]


def test_stop_rules(spark):
    df = spark.createDataFrame([(["一个", "一心一意", "abc", "123", "abc1", "！！", "中国", "39天", "的"],)],
                               "tokens array<string>")
    got = df.select(remove_stop_tokens(F.col("tokens"), ["的"]).alias("t")).collect()[0].t
    assert got == ["一心一意", "abc1", "中国", "39天"]


def test_replace_and_patch(spark):
    base = spark.createDataFrame([("k", "a", "b"), ("j", "x", "y")], "uid string, name string, bio string")
    change = spark.createDataFrame([(1, "k", None, "c"), (2, "z", "q", "q")],
                                   "edit_id bigint, uid string, name string, bio string")
    replaced = {r.uid: (r.name, r.bio) for r in corrections.replace_rows(base, change, "uid", ["name", "bio"]).collect()}
    patched = {r.uid: (r.name, r.bio) for r in corrections.patch_rows(base, change, "uid", ["name", "bio"]).collect()}
    upserted = {r.uid: (r.name, r.bio) for r in corrections.upsert_rows(base, change, "uid", ["name", "bio"]).collect()}
    assert replaced == {"k": (None, "c"), "j": ("x", "y")}
    assert patched == {"k": ("a", "c"), "j": ("x", "y")}
    assert upserted == {"k": ("a", "c"), "j": ("x", "y"), "z": ("q", "q")}


def test_words_are_cut_and_filtered_over_whole_batches():
    d = build_dictionary(["高温", "高温天气", "天气", "卡拉OK厅", " 气"], ["分钟", "分"])
    texts = [None, "高温天", "高温天气", "", "天天气 气", "73分钟a7分卡拉OK厅卡拉OK", "9分"]
    assert segment_texts(texts, d).to_pylist() == [
        None, ["高温", "天"], ["高温天气"], [], ["天", "天气", "气"], ["73分钟", "a7", "分", "卡拉OK厅", "卡", "拉", "OK"], ["9分"]]


def test_words_and_runs_end_with_their_text():
    d = build_dictionary(["高温", "温高温"], ["分钟"])
    assert segment_texts(["高", "温高", "温7", "8", "分", "钟", None, " "], d).to_pylist() == [
        ["高"], ["温", "高"], ["温", "7"], ["8"], ["分"], ["钟"], None, []]


def test_single_characters_are_cut_without_looking_at_each(monkeypatch):
    looked_at, cut = [], segment._long_tokens
    monkeypatch.setattr(segment, "_long_tokens", lambda text, places, *rest: looked_at.extend(places) or cut(text, places, *rest))
    assert segment_texts(["好" * 500 + "高温" + "好" * 500], build_dictionary(["高温"]))[0].as_py() == ["好"] * 500 + ["高温"] + ["好"] * 500
    assert looked_at == [500]


def test_stop_tokens_are_removed_from_any_lists(spark):
    lists = [["的", "好看", None, "好看", "abc", "12", "a1"], None, [], ["三天", "三天三夜", "……", ""]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, tokens array<string>").coalesce(1)
    got = [r.t for r in df.select("i", remove_stop_tokens(F.col("tokens"), ["的"]).alias("t")).orderBy("i").collect()]
    assert got == [["好看", "好看", "a1"], None, [], ["三天三夜"]]
