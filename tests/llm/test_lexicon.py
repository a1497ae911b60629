"""The lexicon's automaton against a plain edit-distance search, on made-up words."""

from __future__ import annotations

import random

from moodlens.llm.toxicity import FUZZY_LETTERS, Lexicon


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_finds_what_a_plain_search_finds():
    rng = random.Random(9)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 7))) for _ in range(60)})
    lexicon, hits = Lexicon(terms), 0
    for _ in range(4000):
        word = "".join(rng.choices("abcd", k=rng.randint(0, 8)))
        near = [(d, t) for t in terms if (d := edits(word, t)) <= (1 if len(t) >= FUZZY_LETTERS else 0)]
        assert lexicon.find(word) == min(near, default=None), word
        hits += bool(near)
    assert hits > 200


def test_any_letter_of_a_term_may_be_wrong():
    lexicon = Lexicon(["idiot"])
    for word in ("idiot", "udiot", "diot", "xidiot", "idiox", "idio", "idiott", "idot"):
        assert lexicon.find(word) == (int(word != "idiot"), "idiot")
    assert lexicon.find("dito") is None and lexicon.find("") is None
