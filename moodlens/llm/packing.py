"""Pack tokenised documents into training sequences of a fixed capacity, by minimum bin slack.

Only how many pieces there are of each length matters for the plan, and there are no more lengths than
tokens in a sequence. A sequence starts with the longest piece left. Subset sums of the other lengths,
kept as the bits of one number, show the fullest combination that still fits. It is taken as often as
its lengths last, so the plan stays small whatever the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.common import stored
from moodlens.llm.tokens import read_tokenizer

CAPACITY, END_ID = 4096, 1
PIECES = "doc_id long, piece int, start long, length long, ids binary"
MOST_WORDS, BATCH_PIECES = 250_000, 1024
# In UTF-8: letters of English and Western Europe, with an apostrophe before them; digits; signs.
LETTER = rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])"
PART = re.compile(rb"'?" + LETTER + rb"+|[0-9]+|[^a-z0-9\x80-\xff]+")
# Anything else, which may join with its neighbours, and the start of a special token.
UNUSUAL = re.compile(rb"[\x80-\xc2\xc4-\xff](?<!\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])|<\|")


class Memory(dict):
    """What ``make`` gives for a key, kept for those seen last."""

    def __init__(self, make: Callable[[bytes], bytes]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: bytes) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= MOST_WORDS:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


@lru_cache(maxsize=1)
def word_ids(definition: str) -> Memory:
    """Ids of words, as little-endian unsigned 32-bit integers.

    For tokenizers that lower-case, drop blanks and part letters from other characters. A word of plain
    letters, digits and signs is so the sum of its parts, of which there are fewer than of words.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A byte-level vocabulary writes bytes as characters: printable ones as themselves, the others, in order, from U+0100.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    written = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}

    def encode(part: bytes) -> bytes:
        text = part.decode()
        if text.isalpha() and not UNUSUAL.search(part):  # nothing to normalise or split, which takes most of the time
            ids = [t.id for t in tokenizer.model.tokenize(text.lower().encode().decode("latin-1").translate(written))]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    parts = Memory(encode)
    return Memory(lambda word: parts[word] if UNUSUAL.search(word) else b"".join(map(parts.__getitem__, PART.findall(word.lower()))))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of each whole text and ``end_id``, in pieces.

    Only a document of more than ``capacity`` ids has more than one piece; all but its last are full.
    Null counts as an empty text, whose one piece holds the end id alone. ``ids`` are little-endian
    unsigned 32-bit integers, those of the tokenizers library without added special tokens. Rows that
    share a doc_id count each.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = b"".join(map(table.__getitem__, (text.as_py() or b"").split())) + end
                rows += [(doc, at // width, at // 4, len(ids[at:at + width]) // 4, ids[at:at + width]) for at in range(0, len(ids), width)]
                if len(rows) >= BATCH_PIECES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text")).mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How often to take each length, so that their sum comes closest to ``room`` without passing it.

    ``counts`` says how many there are of each; long ones are tried first.
    """
    sums, steps, within = 1, [], (2 << room) - 1
    for length in sorted((n for n, k in counts.items() if k and n <= room), reverse=True):
        steps.append((length, sums))
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            sums |= sums << times * length & within
            left, times = left - times, 2 * times
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths, each with how many sequences take it; together they use up ``counts``."""
    left, plan = {n: k for n, k in counts.items() if k}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        taken = Counter({longest: 1}) + Counter(fullest(rest, capacity - longest))
        uses = min(left[n] // times for n, times in taken.items())
        plan.append((uses, dict(taken)))
        left = {n: k for n, v in left.items() if (k := v - uses * taken.get(n, 0))}
    return plan


def layout(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Where the pieces of each length go: rows of length, number of the first piece, pieces in each
    sequence, first sequence and place of the first piece there; sorted."""
    given, rows, sequence = Counter(), [], 0
    for uses, taken in plan:
        place = 0
        for length, times in taken.items():
            rows.append((length, given[length], times, sequence, place))
            given[length] += uses * times
            place += times * length
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id``, from 0 without gaps, and ``offset``, the piece's place in its sequence.

    Pieces of ``length`` 1 to ``capacity`` are packed into as few sequences as the method can; in each,
    they follow one another without gaps. Columns of the names given are replaced.
    """
    @F.pandas_udf("long")
    def number(lengths: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in lengths:
            yield batch.groupby(batch).cumcount() + seen[batch]
            seen += np.bincount(batch, minlength=capacity + 1)

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Each task numbers its own pieces of a length; those of the tasks before it are added afterwards.
    held = stored(pieces.select(*names, number.asNondeterministic()(F.col("length").cast("long")).alias("_nth"),
                                F.spark_partition_id().alias("_part")), "pieces")
    counts = stored(held.groupBy("_part", "length").agg(F.count("*").alias("n")), "lengths")
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    places = pieces.sparkSession.sparkContext.broadcast(layout(plan))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        table, length, nth = places.value, lengths.to_numpy(), numbers.to_numpy()
        row = table[np.searchsorted(table[:, 0] << 48 | table[:, 1], length << 48 | nth, side="right") - 1]
        nth = nth - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * length})

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    joined = held.join(before.hint("merge"), ["_part", "length"])
    return joined.withColumn("_at", place(F.col("length").cast("long"), F.col("_nth") + F.col("_before"))).select(*names, "_at.*")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))
