"""Packing: every token of every text stands once in the sequences, which are as full as they can be."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from moodlens.llm import packing

SCHEMA = "doc_id long, text string, offset string, sequence_id string"


def test_sequences_hold_every_text(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(file), random.Random(3)
    texts = [" ".join("".join(rng.choices("abeinorst", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    texts += [None, "", " \t\n", "I'LL it's ÉTÉ é ΟΔΟΣ", "x<|endoftext|>y <|startoftext|>", "a\x1cb \x1f ", "́a ̈", "one two " * 3000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts + texts[:9])], SCHEMA).repartition(4)
    packed = packing.pack(packing.token_pieces(docs, file, capacity=256), capacity=256).cache()
    pieces: dict = {}
    for row in packed.collect():
        assert len(row["ids"]) == 4 * row["length"] and row["start"] == 256 * row["piece"]
        pieces.setdefault(row["doc_id"], []).append(row)
    assert len(pieces) == len(texts) + 9
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for doc_id, text in enumerate(texts + texts[:9]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        found = b"".join(whole[p["sequence_id"]][4 * p["offset"]:4 * (p["offset"] + p["length"])]
                         for p in sorted(pieces[doc_id], key=lambda p: p["piece"]))
        assert np.frombuffer(found, "<u4").tolist() == ids
    total = packed.agg(F.sum("length")).first()[0]
    assert sum(len(ids) // 4 for ids in whole.values()) == total and max(len(ids) for ids in whole.values()) <= 4 * 256
    assert sorted(whole) == list(range(len(whole))) and len(whole) <= -(-total // 256) + 1


def test_words_are_the_sums_of_their_parts():
    """Made-up words in which contractions, signs, digits and accents meet."""
    from tokenizers import Tokenizer

    file, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(7)
    library, table = Tokenizer.from_file(file), packing.word_ids(packing.read_tokenizer(file))
    bits = ["'", "'s", "'S", "'ll", "''", "a", "Ab", "re", "É", "é", "À", "à", "×", "÷", "ß", "ÿ", "e\u0301", "\u0338", "=", "!", "…", "5", "12", "½", "_",
            "“", "\u00a0", "中", "İ", "Σ", "<|endoftext|>", "<|ENDOFTEXT|>", "<", "|", "\x1c", "\x00", "😀"]
    for _ in range(6000):
        word = "".join(rng.choices(bits, k=rng.randint(1, 5)))
        assert np.frombuffer(table[word.encode()], "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(docs, file))
    assert packed.count() == 0 and packing.sequences(packed).count() == 0


def test_fullest_equals_all_combinations():
    rng = random.Random(8)
    for _ in range(300):
        lengths, room = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))], rng.randint(0, 70)
        taken = packing.fullest({n: lengths.count(n) for n in lengths}, room)
        assert all(k <= lengths.count(n) for n, k in taken.items())
        sums = [sum(c) for size in range(len(lengths) + 1) for c in combinations(lengths, size)]
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)


def test_plan_uses_up_all_lengths_and_stays_small():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 10 ** 9) for n in rng.sample(range(1, 4097), 1500)}
    plan = packing.plan_sequences(counts)
    used: dict = {}
    for uses, taken in plan:
        assert uses > 0 and sum(n * k for n, k in taken.items()) <= 4096
        for n, k in taken.items():
            used[n] = used.get(n, 0) + uses * k
    assert used == counts and len(plan) < 8000
