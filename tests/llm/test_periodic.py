"""Periodic runs against a plain search of all periods, on made-up words with nested and crossing repeats."""

from __future__ import annotations

import random

import pytest

from moodlens.llm import periodic


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            part = words[start:start + period]
            smallest = not any(period % d == 0 and part == part[:d] * (period // d) for d in range(1, period))
            if length >= max(24, 3 * period) and smallest:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found)


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng, out = random.Random(6), []
    for size in [3, 23, 24, 25, 60, 130, 300, 700] * 16:
        words = rng.choices([f"w{i}" for i in range(rng.choice([2, 3, 40, 900]))], k=size)
        for _ in range(rng.randint(0, 4)):
            at, period = rng.randrange(size), rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 60])
            for i in range(at + period, min(size, at + period * rng.randint(3, 14) + rng.randint(0, period))):
                words[i] = words[i - period]
        out.append(words)
    return out + [["a"] * 24, ["a"] * 23, ["a"] * 500, ["a", "b", "a"] * 100, ["x"] + ["a", "a", "b"] * 33 + ["y"], []]


def test_equals_a_plain_search(spark, texts):
    rows = [(i, rng, "x", "y") for i, rng in enumerate(" \n".join(words) for words in texts)]
    rows += [(None, " \t\x0b ", None, None), (7, None, None, None), (7, "one two", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row string").repartition(3)
    found = periodic.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    got = found.collect()
    assert len(got) == len(rows)
    odd = [r for r in got if r["row"] is None]
    assert sorted((r["collapsed"], len(r["runs"])) for r in odd) == [("", 0), ("", 0), ("one two", 0)]
    some = 0
    for r in (r for r in got if r["row"]):
        words = texts[r["doc_id"]]
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs, words
        assert r["collapsed"] == collapse(words, runs)
        some += len(runs)
    assert some > 60


def test_a_long_text_and_an_empty_table(spark):
    words = [str(i) for i in range(30000)]
    words[5000:26000] = words[5000:10250] * 4
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = periodic.collapse_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(5000, 21000, 5250)]
    assert row["collapsed"].split() == words[:10250] + words[26000:]
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
