"""Plain-Python restatements of the text and edit rules, used as brute-force checks on the
small test tables (which fit in the test process)."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq

EDGE = "".join(chr(i) for i in range(0x21))


def read(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def comment_rows(data_dir: str):
    """Accepted comment records as dicts (record_id, topic, message_id, text, uid)."""
    out = []
    for r in read(data_dir, "comment_records"):
        try:
            text = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        f = [x.strip(EDGE) for x in text.split("\t")]
        if len(f) < 4:
            continue
        out.append({"record_id": r["record_id"], "topic": f[0], "message_id": f[1], "text": f[2], "uid": f[3]})
    return out


def lexicon(data_dir: str):
    rows = read(data_dir, "lexicon")
    words = {r["word"].strip(EDGE) for r in rows} - {""}
    measure = {r["word"].strip(EDGE) for r in rows if r["pos"].strip(EDGE) == "q"} - {""}
    function = {r["word"].strip(EDGE) for r in rows if r["pos"].strip(EDGE) in set("pecruxo")} - {""}
    return words, measure, function


def stop_words(data_dir: str):
    words = set()
    for r in read(data_dir, "stop_words"):
        w = r["line"].lstrip("﻿").strip(EDGE)
        if w:
            words.add(w)
    return words


def segment(text: str, words: set, measure: set) -> list[str]:
    longest = max((len(w) for w in words), default=1)
    out, i = [], 0
    alnum = re.compile(r"[A-Za-z0-9]+")
    while i < len(text):
        if text[i].isspace():
            i += 1
            continue
        m = alnum.match(text, i)
        if m:
            tok, j = m.group(), m.end()
            if tok.isdigit():
                for size in range(longest, 0, -1):
                    if text[j:j + size] in measure and len(text[j:j + size]) == size:
                        tok, j = tok + text[j:j + size], j + size
                        break
            out.append(tok)
            i = j
            continue
        for size in range(min(longest, len(text) - i), 0, -1):
            if size == 1 or text[i:i + size] in words:
                out.append(text[i:i + size])
                i += size
                break
    return out


def is_stop(t: str, stops: set) -> bool:
    return (t in stops or re.fullmatch(r"[A-Za-z]+", t) is not None or re.fullmatch(r"[0-9]+", t) is not None
            or re.search(r"[A-Za-z0-9一-龥]", t) is None
            or (len(t) <= 3 and t[0] in "一二三四五六七八九十"))


def filtered_tokens(data_dir: str) -> dict:
    words, measure, _ = lexicon(data_dir)
    stops = stop_words(data_dir)
    return {c["record_id"]: (c["topic"], [t for t in segment(c["text"], words, measure) if not is_stop(t, stops)])
            for c in comment_rows(data_dir)}


def tf_idf(docs: dict) -> dict:
    n = len(docs)
    df = Counter(w for toks in docs.values() for w in set(toks))
    out = {}
    for key, toks in docs.items():
        for w, tf in Counter(toks).items():
            idf = math.log((n + 1) / (df[w] + 1))
            out[(key, w)] = (tf, idf, tf * idf)
    return out


VALUE_COLUMNS = ["name", "bio", "following", "followers", "gender", "verified", "verified_reason", "user_url",
                 "location"]


def apply_edits(base: dict, edits: list[dict]) -> dict:
    """Fold the edit log over ``{uid: {column: value}}`` in edit_id order."""
    table = {k: dict(v) for k, v in base.items()}
    for e in sorted(edits, key=lambda e: e["edit_id"]):
        uid, op = e["uid"], e["op"]
        row = table.get(uid)
        if op == "put":
            if row is None:
                table[uid] = {c: e[c] for c in VALUE_COLUMNS}
            else:
                row.update({c: e[c] for c in VALUE_COLUMNS if e[c] is not None})
        elif op == "update_selective" and row is not None:
            row.update({c: e[c] for c in VALUE_COLUMNS if e[c] is not None})
        elif op == "update" and row is not None:
            row.update({c: e[c] for c in VALUE_COLUMNS})
        elif op == "insert" and row is None:
            table[uid] = {c: e[c] for c in VALUE_COLUMNS}
        elif op == "delete":
            table.pop(uid, None)
        elif op == "delete_columns" and row is not None:
            for c in e["cleared"] or []:
                if c in row:
                    row[c] = None
    return table
