"""Dictionary word segmentation and token filters.

Segmentation scans a text left to right by code point and takes, at each position, the
longest dictionary word starting there (forward maximum matching). Runs of ASCII letters and
digits form one token; a run of digits absorbs the longest following measure word ('39天').
White space is skipped. A code point that starts no word is a token by itself.

The scan runs over whole Arrow batches of each partition; the dictionary is reference data of
bounded size, checked and shipped to the executors once as a broadcast variable. Stop words are
removed in the same pass; the other token filters are JVM-side array expressions.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.functions.fields import trim_control

# Part-of-speech tags of function words that content tokens leave out: prepositions,
# interjections, conjunctions, pronouns, auxiliaries, unknown and onomatopoeia.
FUNCTION_WORD_TAGS = ("p", "e", "c", "r", "u", "x", "o")
# Tag of measure words that join a preceding number.
MEASURE_TAG = "q"
# Numeral characters one to ten; short tokens starting with one of them are numerals.
NUMERAL_START = "一二三四五六七八九十"
# A bound on the word lists held in executor memory; the lexicon and stop lists are fixed
# reference data far below it.
MAX_DICTIONARY_WORDS = 5_000_000
# Letters, digits, no letter at all, or a short numeral.
STOP_TOKEN = re.compile(f"[A-Za-z]+|[0-9]+|[^A-Za-z0-9一-龥]*|[{NUMERAL_START}].{{0,2}}", re.DOTALL)

# White space, and ASCII letters and digits, by code point; the last place stands for all that follow.
IS_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
IS_ALNUM = np.array([c < 128 and chr(c).isalnum() for c in range(0x3002)])
# Slots for the hashed first two characters of the dictionary's words.
PAIR_SLOTS = 1 << 20


def _ascii_alnum(ch: str) -> bool:
    return ch < "\x80" and ch.isalnum()


def _index(words, start: int) -> dict:
    """The lengths of the words that begin with the same ``start`` characters, longest first."""
    lengths: dict[str, set] = {}
    for w in words:
        if len(w) >= start:
            lengths.setdefault(w[:start], set()).add(len(w))
    return {first: tuple(sorted(ls, reverse=True)) for first, ls in lengths.items()}


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    """The slot of each character with the next one."""
    return (codes[:-1] * np.uint32(40503) + codes[1:]) % np.uint32(PAIR_SLOTS)


def build_dictionary(words, measure_words=()) -> tuple:
    """``(words, lengths by first two characters, measure words, their lengths by first character,
    slots of the first two characters)`` in types that pickle without this package on the executors.

    Words that begin with white space or with an ASCII letter or digit are left out, as none is looked for there.
    """
    words = frozenset(w for w in words if w and not w[0].isspace() and not _ascii_alnum(w[0]))
    measure_words = frozenset(w for w in measure_words if w)
    lengths, slots = _index(words, 2), np.zeros(PAIR_SLOTS, bool)
    slots[_pair_slots(_code_points("".join(lengths)))[::2]] = True
    return words, lengths, measure_words, _index(measure_words, 1), slots


def segment_text(text: str, d: tuple) -> list[str]:
    """Forward maximum matching of ``text`` against a ``build_dictionary`` result."""
    return segment_texts([text], d)[0].as_py()


def _long_tokens(text: str, places: list[int], stops: list[int], runs: list[int], d: tuple) -> tuple[list[int], list[int]]:
    """Starts and ends of the words and runs at ``places``, each within its own text, which ends at ``stops``.

    ``runs`` tells where the letters and digits from a place on end: at the place itself if it has none.
    """
    words, lengths, measure_words, measure_lengths, _ = d
    starts, ends, i = [], [], 0
    for at, stop, run in zip(places, stops, runs):
        if at < i:
            continue
        if run > at:
            i = run
            if i < stop and text[at:i].isdigit():
                for size in measure_lengths.get(text[i], ()):
                    if i + size <= stop and text[i:i + size] in measure_words:
                        i += size
                        break
            starts.append(at)
            ends.append(i)
            continue
        for size in lengths.get(text[at:at + 2], ()):
            if text[at:at + size] in words and at + size <= stop:
                i = at + size
                starts.append(at)
                ends.append(i)
                break
    return starts, ends


def segment_texts(texts: list[str | None], d: tuple) -> pa.Array:
    """The tokens of each text; a missing text has none.

    All texts are cut together: only places where a word or a run may begin are looked at one by one.
    """
    text = "".join(t or "" for t in texts)
    borders = np.cumsum([0, *(len(t or "") for t in texts)])
    codes = _code_points(text)
    kind = np.minimum(codes, len(IS_SPACE) - 1)
    places = IS_ALNUM[kind]
    others = np.append(np.flatnonzero(~places), len(codes))
    places[:-1] |= d[4][_pair_slots(codes)]
    places = np.flatnonzero(places)
    stops = borders[np.searchsorted(borders, places, side="right")]
    runs = np.minimum(others[np.searchsorted(others, places)], stops)
    starts, ends = _long_tokens(text, places.tolist(), stops.tolist(), runs.tolist(), d)

    # Characters after the first of a long token begin none; white space outside of them is left out.
    depth = np.zeros(len(codes) + 1, np.int8)
    depth[np.array(starts, int) + 1] += 1
    depth[np.array(ends, int)] -= 1
    inner = np.cumsum(depth[:-1], dtype=np.int8) > 0
    kept = inner | ~IS_SPACE[kind]
    first = kept & ~inner
    width = kept * (1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))
    offsets = np.append((np.cumsum(width) - width)[first], width.sum()).astype(np.int32)
    data = codes[kept].tobytes().decode("utf-32-le").encode()
    tokens = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    return _lists(np.concatenate([[0], np.cumsum(first)])[borders], tokens, [t is None for t in texts])


def _lists(borders, tokens: pa.Array, missing) -> pa.Array:
    """Lists cut from ``tokens`` at the borders, null where ``missing``."""
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), tokens, mask=pa.array(missing, pa.bool_()))


def strip_for_cleaning(text: str) -> str:
    """Remove every '&nbsp;' entity and every white-space character."""
    text = text.replace("&nbsp;", "")
    return "".join(ch for ch in text if not ch.isspace())


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """Distinct trimmed words with their trimmed tags (a word may carry several tags)."""
    return (lexicon.select(trim_control(F.col("word")).alias("word"),
                           trim_control(F.col("pos")).alias("pos"))
            .where(F.length("word") > 0).distinct())


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_DICTIONARY_WORDS + 1).collect()
    if len(rows) > MAX_DICTIONARY_WORDS:
        raise ValueError(f"{what} has more than {MAX_DICTIONARY_WORDS} entries; it is meant "
                         "to be fixed reference data")
    return rows


@dataclass
class Segmenter:
    """A dictionary shipped to the executors and the UDFs that use it."""

    broadcast: object
    function_words: list
    spark: SparkSession

    def tokens(self, text: Column) -> Column:
        """Segmented tokens of a text column (an empty text gives an empty list)."""
        return _segment_udf(self.broadcast, False)(text)

    def clean_tokens(self, text: Column) -> Column:
        """Tokens of the text after removing white space and '&nbsp;' entities."""
        return _segment_udf(self.broadcast, True)(text)


def make_segmenter(spark: SparkSession, lexicon: DataFrame) -> Segmenter:
    """Load the lexicon once (bounded reference data) and broadcast it to the executors."""
    entries = lexicon_words(lexicon)
    rows = _bounded_collect(entries, "the lexicon")
    words = {r.word for r in rows}
    measures = {r.word for r in rows if r.pos == MEASURE_TAG}
    function_words = sorted({r.word for r in rows if r.pos in FUNCTION_WORD_TAGS})
    # Ship this module's code with the UDF so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bc = spark.sparkContext.broadcast(build_dictionary(words, measures))
    return Segmenter(bc, function_words, spark)


def _segment_udf(bc, clean: bool):
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def segment(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        return segment_texts([t and strip_for_cleaning(t) for t in rows] if clean else rows, bc.value)

    return segment


def stop_word_set(stop_words: DataFrame) -> list[str]:
    """The clean stop words as a list (bounded reference data)."""
    return sorted(r.word for r in _bounded_collect(stop_words, "the stop-word list"))


def remove_stop_tokens(tokens: Column, stops: list[str]) -> Column:
    """Drop stop words, pure ASCII-letter and pure digit tokens, tokens without a letter,
    digit or CJK character, and short numerals; order and repeats of the rest are kept.

    Each distinct token of a batch is judged once.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    stops = frozenset(stops)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def remove(lists: pa.Array) -> pa.Array:
        found = lists.flatten().dictionary_encode()
        keep = [t is not None and t not in stops and not STOP_TOKEN.fullmatch(t) for t in found.dictionary.to_pylist()]
        kept = np.array([*keep, False])[found.indices.fill_null(len(keep)).to_numpy(zero_copy_only=False)]
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        borders = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
        return _lists(borders, found.dictionary.take(found.indices.filter(pa.array(kept))), lists.is_null())

    return remove(tokens)


def keep_content_tokens(tokens: Column, function_words: list[str]) -> Column:
    """Drop single characters and words the lexicon tags as function words."""
    if function_words:
        return F.filter(tokens, lambda t: (F.length(t) > 1) & ~t.isin(function_words))
    return F.filter(tokens, lambda t: F.length(t) > 1)


def drop_punctuation_tokens(tokens: Column) -> Column:
    """Drop tokens made only of Unicode punctuation (categories Pc Pd Ps Pe Pi Pf Po)."""
    return F.filter(tokens, lambda t: ~t.rlike(r"^\p{P}+$"))
