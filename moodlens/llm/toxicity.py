"""Toxicity of texts by a lexicon that also catches misspelled terms, read in context.

The terms stand in a trie. A Levenshtein automaton walks it along with each word and finds the terms
at most one edit away. A window around each hit tells abuse from quotation: words that report speech
and quotation marks speak for the latter, words that address the reader for the former. Terms and
weights are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_ROWS = 3000
LETTERS = re.compile(r"[^\W\d_]+")
# Letters, and what follows if a single digit or sign parts them from more letters, as in "id1ot".
PARTED = re.compile(r"([^\W\d_]++)(?=((?:[^\w\s]|[\d_])[^\W\d_]+)?)")
REPORTING = frozenset("""said says say wrote writes called calls quoted quote word term
    sagte sagt schrieb nannte wort dit disait écrit mot appelé dijo dice escribió palabra llamó""".split())
ADDRESSING = frozenset("you your youre du dein deine dich ihr tu toi ton ta vous tú tu usted eres vosotros".split())
OPENING, CLOSING = "\"“«„‘", "\"”»“’"
WINDOW, WINDOW_CHARS = 4, 40
# A stem stands for all words that start with it. A misspelling is only looked for in terms of five letters or more.
STEM, FUZZY_LETTERS = "*", 5


class Lexicon:
    """A trie of terms, walked by Levenshtein automata.

    A state is the set of trie nodes that a word's letters can have reached, each with its edits.
    The states and moves met so far are kept, so a word costs a look-up per letter.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term.rstrip(STEM):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stems if term.endswith(STEM) else self.ends)[node] = term
        # At the start no letter is read, and the term's first one may be missing.
        self.states: list[frozenset] = [frozenset(), frozenset({(0, 0), *((n, 1) for n in self.children[0].values())})]
        self.numbers = {s: i for i, s in enumerate(self.states)}
        self.moves: dict[tuple[int, str], int] = {}
        self.hits: dict[int, tuple] = {}

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            down = self.children[node]
            if letter in down:
                reached.add((down[letter], edits))
            if not edits:
                reached.add((node, 1))  # the word has a letter too many
                reached.update((n, 1) for n in down.values())  # or a wrong one
        for node, edits in list(reached):
            if not edits:
                reached.update((n, 1) for n in self.children[node].values())  # or will lack the next one
        reached = frozenset(r for r in reached if not (r[1] and (r[0], 0) in reached))
        number = self.moves[state, letter] = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        return number

    def _hit(self, state: int, table: dict[int, str]) -> tuple[int, str] | None:
        found = [(edits, table[node]) for node, edits in self.states[state] if node in table]
        return min((f for f in found if not f[0] or len(f[1].rstrip(STEM)) >= FUZZY_LETTERS), default=None)

    def find(self, word: str) -> tuple[int, str] | None:
        """Edits and term of the closest term; a stem has to be right."""
        state = 1
        for letter in word:
            to = self.moves.get((state, letter))
            state = self._move(state, letter) if to is None else to
            if not state:
                return None
            if state not in self.hits:
                stem = self._hit(state, self.stems)
                self.hits[state] = (stem if stem and not stem[0] else None, self._hit(state, self.ends))
            if self.hits[state][0]:
                return self.hits[state][0]
        return self.hits[state][1] if word else None


def abuse(text: str, start: int, end: int) -> float:
    """From 0, surely quoted, to 1, surely meant, for the word at ``start`` to ``end``."""
    before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
    near = {*LETTERS.findall(before)[-WINDOW:], *LETTERS.findall(after)[:WINDOW]}
    quoted = before.rstrip()[-1:] in tuple(OPENING) and after.lstrip(" .,!?")[:1] in tuple(CLOSING)
    return 1 / (1 + math.exp(2.5 * quoted + 1.5 * bool(near & REPORTING) - 1.5 * bool(near & ADDRESSING) - 2))


def evidence(text: str | None, lexicon: Lexicon) -> tuple[float, float, float, list[str]]:
    """Meant terms, misspelled terms, quoted terms and the terms found, over the whole text."""
    text = (text or "").lower()
    words = set(PARTED.findall(text))
    found = {w: hit for w in {w for w, _ in words} if (hit := lexicon.find(w))}
    found |= {w + rest: hit for w, rest in words if rest and w not in found and rest[1:] not in found
              and (hit := lexicon.find(w + rest))}
    exact = fuzzy = quoted = 0.0
    if found:
        for m in PARTED.finditer(text):
            part = 1 if m[1] in found else 2
            if hit := found.get(m[1] if part == 1 else m[1] + (m[2] or "")):
                meant = abuse(text, m.start(), m.end(part))
                quoted += 1 - meant
                if hit[0]:
                    fuzzy += meant
                else:
                    exact += meant
    return exact, fuzzy, quoted, sorted({hit[1] for hit in found.values()})


def learn_terms(docs: list[tuple[set[str], int]]) -> list[str]:
    """Words and stems that many toxic documents have and almost no others.

    The toxic documents' words below these stems come on top, as only full words match misspelled.
    Of near copies, which share their rarest long words, one counts.
    """
    seen, texts = set(), []
    for words, toxic in docs:
        mark = tuple(sorted(zlib.crc32(w.encode()) for w in words if len(w) > 7)[:2])
        if not mark or (mark, toxic) not in seen:
            seen.add((mark, toxic))
            texts.append((words, toxic))
    counts = (Counter(), Counter())
    for words, toxic in texts:
        counts[toxic].update(words | {w[:n] + STEM for w in words for n in range(4, min(len(w), 9))})
    n = [max(1, sum(t == label for _, t in texts)) for label in (0, 1)]
    least = max(3, 0.01 * n[1])
    good = {t: k for t, k in counts[1].items() if k >= least and k / n[1] > 30 * (counts[0][t] + 0.5) / n[0]}
    # A longer stem or word that is nearly as frequent says the same, more exactly.
    longer: dict[str, int] = {}
    for term, k in good.items():
        bare = term.rstrip(STEM)
        for size in range(4, len(bare) + (not term.endswith(STEM))):
            longer[bare[:size] + STEM] = max(longer.get(bare[:size] + STEM, 0), k)
    terms = [t for t in sorted(good, key=lambda t: (-good[t], t)) if longer.get(t, 0) < 0.9 * good[t]]
    stems = {t.rstrip(STEM) for t in terms if t.endswith(STEM)}
    terms = [t for t in terms if not any(t[:i] in stems for i in range(4, len(t.rstrip(STEM))))]
    stems = {t.rstrip(STEM) for t in terms if t.endswith(STEM)}
    words = {w for text, toxic in texts if toxic for w in text if any(w[:i] in stems for i in range(4, len(w) + 1))}
    return terms + sorted(words - set(terms))


def fit_weights(x: np.ndarray, y: np.ndarray, positive: float) -> np.ndarray:
    """Logistic regression by Newton's method; ``positive`` is the share of toxic documents to expect."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    if len(set(y.tolist())) == 2:
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        share = min(max(y.mean(), 1e-6), 1 - 1e-6)
        w[0] -= math.log(share / (1 - share))
    positive = min(max(positive, 1e-3), 0.5)
    w[0] += math.log(positive / (1 - positive))
    return w


def scaled(exact: float, fuzzy: float, quoted: float) -> list[float]:
    return [min(exact, 1.0), math.log1p(exact), math.log1p(fuzzy), math.log1p(quoted)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> tuple[list[str], np.ndarray]:
    """Terms and weights from a random sample of about ``train_rows`` documents of each label.

    Half of them give the terms, and the others the weights.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_doc"), "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = labels.sampleBy("toxic", {label: min(1.0, train_rows / n) for label, n in counts.items()}, seed=11)
    picked = F.broadcast(picked)  # about 2 * train_rows ids and labels
    rows = (docs.join(picked, F.col("doc_id") == F.col("_doc")).where("text is not null").select(
        "text", F.col("toxic").cast("int").alias("toxic"), (F.xxhash64("doc_id", F.lit(5)) % 2 == 0).alias("for_terms")).collect())
    terms = learn_terms([(set(LETTERS.findall(r["text"].lower())), r["toxic"]) for r in rows if r["for_terms"]])
    lexicon = Lexicon(terms)
    rest = [r for r in rows if not r["for_terms"]]
    x = np.array([scaled(*evidence(r["text"], lexicon)[:3]) for r in rest]).reshape(-1, 4)
    y = np.array([r["toxic"] for r in rest], float)
    return terms, fit_weights(x, y, counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``terms``, those found.

    Null and empty texts have no terms. Columns of these names are replaced.
    """
    terms, weights = model

    @F.pandas_udf("score double, terms array<string>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        lexicon = judge_lexicon(tuple(terms))
        scores, found = [], []
        for text in texts:
            *values, hits = evidence(text, lexicon)
            z = weights[0] + np.dot(weights[1:], scaled(*values))
            scores.append(1 / (1 + math.exp(-max(-500.0, min(500.0, z)))))
            found.append(hits)
        return pd.DataFrame({"score": scores, "terms": found})

    names = [c for c in docs.columns if c not in ("score", "terms")]
    return docs.withColumn("_judged", judge("text")).select(*names, "_judged.score", "_judged.terms")


_LEXICONS: dict[tuple, Lexicon] = {}


def judge_lexicon(terms: tuple[str, ...]) -> Lexicon:
    """The terms' lexicon, kept with its known states between batches."""
    if terms not in _LEXICONS or len(_LEXICONS[terms].moves) > 1_000_000:
        _LEXICONS.clear()
        _LEXICONS[terms] = Lexicon(list(terms))
    return _LEXICONS[terms]
