"""Resolve a query name to its library function by searching the plan modules."""

from __future__ import annotations

from moodlens.plans import edits, ingest, live, queries, sentiment, trends

_MODULES = (queries, sentiment, edits, ingest, live, trends)
_RENAMED = {"sentiment_split": "sentiment_split_rows"}


def query(name: str):
    attr = _RENAMED.get(name, name)
    for module in _MODULES:
        fn = getattr(module, attr, None)
        if callable(fn):
            return fn
    raise KeyError(name)
