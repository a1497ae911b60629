"""Find secrets in texts: known forms, and tokens that look random.

Known forms are matched by pattern. Every other long token takes a battery of tests that ask
whether it is too random for written text. Their joint p-values are held to a false discovery rate
in each length class, over the whole corpus.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.common import stored

# Kind, pattern, group whose length counts, least length. In order of rank.
FORMS = (
    ("assign", re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
# An equals sign is padding at a token's end; elsewhere it parts a name from its value.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_=-]))?")
# Encodings from the narrowest alphabet to the widest.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("HEX", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
FALSE_DISCOVERIES = 0.001
# Chance that two letters of written text are equal, and that two neighbours differ in class.
TEXT_REPEATS, TEXT_CHANGES = 0.07, 0.08

FOUND = ("known array<struct<start:int,end:int,kind:string>>, "
         "tested array<struct<start:int,end:int,kind:string,length_class:int,evidence:double>>")


def encoding_of(token: str) -> tuple[str, str] | None:
    """The narrowest encoding with all the token's characters. Plain numbers and words have none."""
    used = set(token.rstrip("="))
    if not any(c.isdigit() for c in used) or not any(c.isalpha() for c in used):
        return None
    return next(((name, alphabet) for name, alphabet in ENCODINGS if used <= set(alphabet)), None)


def randomness(token: str, alphabet: str) -> float:
    """How much more random than written text a token is, in standard deviations.

    Sums three tests: chi-squared against equal use of the alphabet, runs of digits, capitals and
    small letters, and the serial correlation of neighbours.
    """
    codes = np.array([alphabet.index(c) for c in token])
    n, size = len(codes), len(alphabet)
    uneven = (np.bincount(codes, minlength=size) ** 2).sum() * size / n - n
    excess = (n - 1) * (size * max(TEXT_REPEATS, 1.5 / size) - 1)
    uniform = (size - 1 + excess - uneven) / math.sqrt(2 * (size - 1) + 4 * excess)
    kinds = np.array([c.isdigit() + 2 * c.isupper() for c in token])
    changes = (kinds[1:] != kinds[:-1]).sum()
    runs = (changes - (n - 1) * TEXT_CHANGES) / math.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))
    centred = codes - codes.mean()
    serial = (centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9)
    return float((uniform + runs - abs(serial) * math.sqrt(n)) / math.sqrt(3))


def scan(text: str) -> tuple[list, list]:
    """Spans of known forms, and the tested tokens outside them with -log10 of their p-values."""
    known = [(*m.span(), kind) for kind, form, group, least in FORMS for m in form.finditer(text)
             if m.end(group) - m.start(group) >= least]
    tested = []
    for m in TOKEN.finditer(text):
        token = m.group().rstrip("=")
        encoding = encoding_of(token)
        if encoding and not any(a < m.end() and m.start() < b for a, b, _ in known):
            p = 0.5 * math.erfc(randomness(token, encoding[1]) / math.sqrt(2))
            tested.append((*m.span(), encoding[0], min(int(math.log2(len(token) / 20)), 5), -math.log10(max(p, 1e-300))))
    return sorted(known, key=lambda s: s[0]), tested


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id, known, random``: the spans of known forms and of random tokens in each whole text.

    Both are arrays of ``(start, end, kind)`` in characters, the end exclusive, by start. A span of
    ``random`` names its encoding. Tokens are ranked by p-value in classes of length, and each class
    keeps the most tokens whose expected share of false finds is at most ``rate``. Null texts have none.
    """
    @F.pandas_udf(FOUND)
    def spans(texts: pd.Series) -> pd.DataFrame:
        found = [scan(t or "") for t in texts]
        fields = ("start", "end", "kind", "length_class", "evidence")
        return pd.DataFrame({name: [[dict(zip(fields, s)) for s in f[i]] for f in found]
                             for i, name in enumerate(("known", "tested"))})

    found = stored(docs.select("doc_id", spans("text").alias("s")).select("doc_id", "s.*"), "secret-spans")
    # Evidence in steps of a tenth, so that a class has few steps however many tokens it has.
    step = F.floor(F.col("t.evidence") * 10)
    steps = found.select(F.explode("tested").alias("t")).groupBy(F.col("t.length_class").alias("class"), step.alias("step")).count()
    strongest = Window.partitionBy("class").orderBy(F.desc("step"))
    whole = Window.partitionBy("class")
    steps = steps.withColumn("found", F.sum("count").over(strongest)).withColumn("all", F.sum("count").over(whole))
    bounds = steps.where(F.pow(F.lit(10.0), -F.col("step") / 10) * F.col("all") <= F.col("found") * rate)
    bounds = {r["class"]: r["bound"] for r in bounds.groupBy("class").agg(F.min("step").alias("bound")).collect()}

    def random_enough(t) -> F.Column:
        passed = F.lit(False)
        for length_class, bound in bounds.items():
            passed = passed | ((t["length_class"] == length_class) & (F.floor(t["evidence"] * 10) >= bound))
        return passed

    random = F.transform(F.filter("tested", random_enough), lambda t: F.struct(t["start"], t["end"], t["kind"]))
    return found.select("doc_id", "known", random.alias("random"))
