"""Queries without reference SQL, checked against plain-Python restatements of their rules
on the small test tables."""

from __future__ import annotations

import csv
import io
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodlens.plans import edits, queries
from tests import reference_python as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_tokenize_texts(spark, data_dir):
    words, measure, _ = ref.lexicon(data_dir)
    expected = {c["record_id"]: ref.segment(c["text"], words, measure) for c in ref.comment_rows(data_dir)}
    got = {r.record_id: list(r.tokens) for r in queries.tokenize_texts(spark, data_dir).collect()}
    assert got == expected


def test_filter_stop_tokens_and_word_cloud(spark, data_dir):
    expected = ref.filtered_tokens(data_dir)
    got = {r.record_id: (r.topic, list(r.tokens)) for r in queries.filter_stop_tokens(spark, data_dir).collect()}
    assert got == expected
    counts = Counter((topic, w) for topic, toks in expected.values() for w in toks)
    cloud = {(r.topic, r.word): r.number for r in queries.topic_word_cloud_rows(spark, data_dir).collect()}
    assert cloud == {k: v for k, v in counts.items() if v >= 2}


def test_content_and_clean_tokens(spark, data_dir):
    words, measure, function = ref.lexicon(data_dir)
    stops = ref.stop_words(data_dir)
    comments = ref.comment_rows(data_dir)
    content = {c["record_id"]: [t for t in ref.segment(c["text"], words, measure)
                                if not ref.is_stop(t, stops) and len(t) > 1 and t not in function]
               for c in comments}
    got = {r.record_id: list(r.tokens) for r in queries.content_tokens(spark, data_dir).collect()}
    assert got == content
    import unicodedata

    def punct(t):
        return all(unicodedata.category(ch) in ("Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po") for ch in t)

    def strip(text):
        return "".join(ch for ch in text.replace("&nbsp;", "") if not ch.isspace())

    clean = {c["record_id"]: [t for t in ref.segment(strip(c["text"]), words, measure) if not punct(t)]
             for c in comments}
    got = {r.record_id: list(r.tokens) for r in queries.clean_tokens(spark, data_dir).collect()}
    assert got == clean


def test_tf_idf_and_summary(spark, data_dir):
    docs = {k: toks for k, (_, toks) in ref.filtered_tokens(data_dir).items()}
    expected = ref.tf_idf(docs)
    got = {(r.record_id, r.word): (r.tf, r.idf, r.weight) for r in queries.tf_idf_weights(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (tf, idf, w) in expected.items():
        assert got[k][0] == tf and math.isclose(got[k][1], idf, rel_tol=1e-12) and math.isclose(got[k][2], w, rel_tol=1e-12)
    s = queries.feature_summary(spark, data_dir).collect()[0]
    assert (s.n_docs, s.n_terms, s.n_entries) == (len(docs), len({w for _, w in expected}), len(expected))
    assert math.isclose(s.max_weight, max(v[2] for v in expected.values()))


def test_vocabulary_is_dense(spark, data_dir):
    docs = ref.filtered_tokens(data_dir)
    vocab = {r.word: r.idx for r in queries.build_vocabulary(spark, data_dir).collect()}
    assert set(vocab) == {w for _, toks in docs.values() for w in toks}
    assert sorted(vocab.values()) == list(range(len(vocab)))


def test_hashed_term_frequency_laws(spark, data_dir):
    docs = ref.filtered_tokens(data_dir)
    for r in queries.hashed_term_frequencies(spark, data_dir).collect():
        toks = docs[r.record_id][1]
        assert sum(r.counts) == len(toks)
        assert len(r.slots) <= len(set(toks))
        assert list(r.slots) == sorted(set(r.slots)) and all(0 <= s < 1 << 18 for s in r.slots)


def test_apply_user_edits_matches_fold(spark, data_dir):
    store = {r.uid: {c: r[c] for c in ref.VALUE_COLUMNS}
             for r in queries.load_user_store(spark, data_dir).collect()}
    log = ref.read(data_dir, "user_edits")
    for e in log:
        for c in ("following", "followers"):
            if e[c] is not None:
                e[c] = int(e[c])
    expected = ref.apply_edits(store, log)
    got = {r.uid: {c: r[c] for c in ref.VALUE_COLUMNS} for r in edits.apply_user_edits_rows(spark, data_dir).collect()}
    assert got == expected


def test_order_amounts_match_csv_module(spark, data_dir):
    lines = sorted(ref.read(data_dir, "order_report_lines"), key=lambda r: r["line_no"])
    header = lines[0]["line"]
    reader = csv.reader(io.StringIO("\n".join(r["line"] for r in lines[1:] if r["line"] != header)),
                        quotechar="'")
    names = next(csv.reader([header], quotechar="'"))
    a, m = names.index("收货地址"), names.index("总金额")
    totals = defaultdict(list)
    for row in reader:
        addr = row[a] if a < len(row) and row[a] != "\\N" else None
        amount = row[m] if m < len(row) else "\\N"
        try:
            value = float(amount) if amount != "\\N" else None
        except ValueError:
            value = None
        totals[addr].append(value)
    expected = {k: (sum(x for x in v if x is not None) if any(x is not None for x in v) else None)
                for k, v in totals.items()}
    got = {r.address: r.total_amount for r in queries.order_amount_by_address(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (v is None and got[k] is None) or math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


def test_topic_overview(spark, data_dir):
    docs = ref.filtered_tokens(data_dir)
    comments = ref.comment_rows(data_dir)
    counts = defaultdict(Counter)
    for topic, toks in docs.values():
        counts[topic].update(toks)
    posts = Counter(r.topic for r in queries.load_post_store(spark, data_dir).collect())
    got = {r.topic: r for r in queries.topic_overview(spark, data_dir).collect()}
    topics = set(posts) | {c["topic"] for c in comments}
    assert set(got) == topics
    for t in topics:
        r = got[t]
        assert r.posts == posts.get(t, 0)
        assert r.comments == sum(1 for c in comments if c["topic"] == t)
        assert r.commenters == len({c["uid"] for c in comments if c["topic"] == t})
        best = min(counts[t].items(), key=lambda kv: (-kv[1], kv[0]))[0] if counts[t] else None
        assert r.top_word == best


def test_approximations_within_bounds(spark, data_dir):
    comments = ref.comment_rows(data_dir)
    exact = defaultdict(set)
    for c in comments:
        exact[c["topic"]].add(c["uid"])
    for r in queries.approx_topic_audience(spark, data_dir).collect():
        assert abs(r.commenters - len(exact[r.topic])) <= 0.05 * len(exact[r.topic])
    likes = defaultdict(list)
    for r in queries.load_post_store(spark, data_dir).collect():
        likes[r.topic].append(r.likes)
    for r in queries.approx_engagement_quantiles(spark, data_dir).collect():
        values = sorted(likes[r.topic])
        n = len(values)
        assert r.posts == n
        for q, v in ((0.5, r.p50_likes), (0.9, r.p90_likes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks)


def test_binary_term_vectors(spark, data_dir):
    vocab = {r.word: r.idx for r in queries.build_vocabulary(spark, data_dir).collect()}
    rows = queries.binary_term_vectors(spark, data_dir).collect()
    assert len(rows) == queries.load_post_store(spark, data_dir).count()
    for r in rows:
        assert list(r.terms) == sorted(set(r.terms)) and all(t in vocab for t in r.terms)
        assert list(r.idx) == [vocab[t] for t in r.terms]


def test_apply_edits_with_tiny_chunks(spark):
    """A key whose edits span many chunks gets the same result as a plain fold."""
    from moodlens.operators import corrections
    import random
    rng = random.Random(7)
    cols = ["name", "bio"]
    base = {"a": {"name": "n0", "bio": "b0"}, "b": {"name": "m0", "bio": None}}
    ops = ["put", "update_selective", "update", "insert", "delete", "delete_columns"]
    log = []
    for i in range(1, 400):
        uid = "a" if i % 3 else rng.choice(["b", "c"])
        op = rng.choice(ops)
        log.append({"edit_id": i, "uid": uid, "op": op,
                    "name": rng.choice([None, f"n{i}"]), "bio": rng.choice([None, f"b{i}"]),
                    "cleared": rng.choice([None, ["name"], ["bio", "zzz"], []])})
    base_df = spark.createDataFrame([(k, v["name"], v["bio"]) for k, v in base.items()],
                                    "uid string, name string, bio string")
    edits_df = spark.createDataFrame([(e["edit_id"], e["uid"], e["op"], e["name"], e["bio"], e["cleared"]) for e in log],
                                     "edit_id bigint, uid string, op string, name string, bio string, "
                                     "cleared array<string>")

    def fold():
        table = {k: dict(v) for k, v in base.items()}
        for e in log:
            row = table.get(e["uid"])
            if e["op"] == "put":
                if row is None:
                    table[e["uid"]] = {c: e[c] for c in cols}
                else:
                    row.update({c: e[c] for c in cols if e[c] is not None})
            elif e["op"] == "update_selective" and row is not None:
                row.update({c: e[c] for c in cols if e[c] is not None})
            elif e["op"] == "update" and row is not None:
                row.update({c: e[c] for c in cols})
            elif e["op"] == "insert" and row is None:
                table[e["uid"]] = {c: e[c] for c in cols}
            elif e["op"] == "delete":
                table.pop(e["uid"], None)
            elif e["op"] == "delete_columns" and row is not None:
                for c in e["cleared"] or []:
                    if c in row:
                        row[c] = None
        return table

    for chunk in (1, 7, 1 << 20):
        out, _ = corrections.apply_edits(base_df, edits_df, "uid", cols, chunk_size=chunk)
        assert {r.uid: {"name": r.name, "bio": r.bio} for r in out.collect()} == fold()


def test_topic_hot_posts(spark, data_dir):
    store = queries.load_post_store(spark, data_dir).collect()
    cols = {"reposts": 0.5, "n_comments": 0.3, "likes": 0.2}
    lo = {c: min(r[c] for r in store) for c in cols}
    hi = {c: max(r[c] for r in store) for c in cols}

    def heat(r):
        return sum(w * (0.5 if hi[c] == lo[c] else (r[c] - lo[c]) / (hi[c] - lo[c])) for c, w in cols.items())

    by_topic = defaultdict(list)
    for r in store:
        by_topic[r.topic].append((-heat(r), r.message_id))
    expected = {(t, i + 1): mid for t, rows in by_topic.items() for i, (_, mid) in enumerate(sorted(rows)[:3])}
    got = {(r.topic, r.rank): r.message_id for r in queries.topic_hot_posts(spark, data_dir).collect()}
    assert got == expected


def test_category_daily_counts(spark, data_dir):
    from moodlens.plans import sentiment
    cats = {r.message_id: r.category for r in sentiment.post_categories(spark, data_dir).collect()}
    got = sentiment.category_daily_counts(spark, data_dir).collect()
    assert sum(r.posts for r in got) == len(cats)
    assert {r.category for r in got} == set(cats.values())
