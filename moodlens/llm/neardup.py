"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch places the hashed shingles of a text into bins, in rounds, until every bin is filled; the
smallest hash of a bin's first round is its coordinate. Two sketches agree in a coordinate with a
probability equal to the texts' similarity. Texts that agree in a whole band of coordinates meet
in a bucket. Each member of a bucket is compared with the others on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import mix, return_memory, stored
from moodlens.llm.components import components

# With 40 bands of 6 coordinates, a pair of similarity 0.8 misses every bucket once in 200,000.
BINS, BAND_ROWS = 240, 6
# Shingles that one task compares at most with as many others.
CELL_SHINGLES = 2_000_000
SHINGLE_BYTES = 5
# Texts whose sketches are held at once.
PART_ROWS = 500

SKETCH = "doc_id long, text_key long, n_shingles long, set_id binary, bands array<long>, shingles binary"
PRIME = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of all words together if there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out * PRIME + codes[i:len(codes) - size + 1 + i])
    return np.unique(out)


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One coordinate per bin: the round that filled it and the smallest hash of that round.

    In the first ``bins`` rounds a shingle's hash chooses its bin; each later round fills one bin
    with all shingles, so every coordinate is filled for any text that has a shingle.
    """
    out = np.zeros(bins, np.uint64)
    done = 0
    while done < 2 * bins and not out.all():
        rounds = np.arange(done, min(2 * bins, done + max(1, 2 * bins // len(shingles))), dtype=np.uint64)
        done = int(rounds[-1]) + 1
        value = mix(shingles[None, :] + PRIME * (rounds[:, None] + np.uint64(1)))
        place = np.where(rounds[:, None] < bins, (value >> np.uint64(40)) % np.uint64(bins), rounds[:, None] - np.uint64(bins) * (rounds[:, None] >= bins))
        entry = np.sort((place << np.uint64(56) | (rounds[:, None] + np.uint64(1)) << np.uint64(40)
                         | value & np.uint64((1 << 40) - 1)).ravel())
        place = (entry >> np.uint64(56)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        new = first[out[place[first]] == 0]
        out[place[new]] = entry[new]
    return out


def band_keys(coordinates: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    keys = np.arange(len(coordinates) // rows, dtype=np.uint64)
    for column in coordinates.reshape(-1, rows).T:
        keys = mix(keys * PRIME + column)
    return keys.view(np.int64)


def _sketches(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield _part_sketches(batch.slice(start, PART_ROWS), size, hashes)
        return_memory()
    hashes.clear()
    return_memory()


def _part_sketches(part: pa.RecordBatch, size: int, hashes: WordHashes) -> pa.RecordBatch:
    n, ids, bands, sets = [], [], [], []
    for text in part["text"]:
        s = shingle_hashes(text.as_py(), size, hashes)
        n.append(len(s))
        ids.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
        bands.append(band_keys(sketch(s)) if len(s) else [])
        sets.append(s.view(np.uint8).reshape(-1, 8)[:, 8 - SHINGLE_BYTES:].tobytes())
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], part["text_key"], pa.array(n, pa.int64()), pa.array(ids, pa.binary()),
         pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
        ["doc_id", "text_key", "n_shingles", "set_id", "bands", "shingles"])


def exact_links(sets: list[bytes], percent: int = 80) -> np.ndarray:
    """For each set, a linked set that stands for its component.

    A set is compared with all others, by the shingles they share, unless it is known to be in
    the first set's component; so every link that joins two components is found.
    """
    def unpacked(b: bytes) -> np.ndarray:
        out = np.zeros((len(b) // SHINGLE_BYTES, 8), np.uint8)
        out[:, 8 - SHINGLE_BYTES:] = np.frombuffer(b, np.uint8).reshape(-1, SHINGLE_BYTES)
        return out.view(np.uint64).ravel()

    sizes = np.array([len(s) // SHINGLE_BYTES for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate([unpacked(s) for s in sets]), return_inverse=True)[1]
    mark, root = np.zeros(codes.max() + 1, bool), np.arange(len(sets))
    for i in range(len(sets)):
        if i and root[i] == root[0]:
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        mark[own] = True
        shared = np.add.reduceat(mark[codes], starts, dtype=np.int64)
        mark[own] = False
        joined = np.unique(root[100 * shared >= percent * (sizes + sizes[i] - shared)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _cell_links(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by([("first", "descending"), ("uid", "ascending")])
    uid = cell["uid"].to_numpy()
    root = exact_links(cell["shingles"].to_pylist())
    linked = root != np.arange(len(root))
    return pa.table({"node": uid[linked], "to": uid[root[linked]]})


def near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Components of documents whose shingle sets are similar: intersection at least 0.8 of union.

    Returns ``doc_id, text_key, n_shingles, component_id, root, kept``, a row for each row of ``docs``.
    Equal sets count as one text from the start. ``component_id`` is the component's smallest
    doc_id, and ``kept`` marks the documents that carry it. Texts without words, null ones too,
    have no shingles, no ``root`` and stand alone. Upper- and lower-case A to Z are the same.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    made = rows.mapInArrow(lambda batches: _sketches(shingle_words, batches), SKETCH)
    sketches = stored(made.withColumn("uid", F.monotonically_increasing_id()), "sketches")
    sets = stored(sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("uid").alias("uid"), F.min("doc_id").alias("least_doc"), F.any_value("bands").alias("bands")), "sets")

    bands = sets.select("uid", F.explode("bands").alias("band"))
    full = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    met = stored(bands.join(full, "band"), "buckets")
    # A bucket's hub is the member that meets most others: as a rule, the text that the rest derive from.
    weight = met.groupBy("uid").agg(F.sum("members").alias("met"))
    hubs = met.join(weight, "uid").groupBy("band").agg(F.max_by("uid", F.struct("met", "uid")).alias("hub"))
    groups = stored(met.join(hubs, "band").select("hub", "uid").distinct(), "groups")

    # Large groups are cut into blocks, and every pair of blocks is compared in a task of its own.
    # Their number grows with the corpus, so they meet their shingles in a merge join, never a broadcast.
    members = groups.hint("merge").join(sketches.select("uid", "shingles"), "uid")
    sizes = groups.join(sketches.select("uid", "n_shingles"), "uid").groupBy("hub").agg(
        F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("uid"), F.col("blocks")).cast("int")
    cells = members.join(sizes, "hub").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = cells.select("hub", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "uid",
                         (F.col("hub") == F.col("uid")).alias("first"), "shingles")
    links = cells.groupBy("hub", "a", "b").applyInArrow(_cell_links, "node long, to long")

    roots = components(links)
    sets = sets.join(roots, sets["uid"] == roots["node"], "left").select(
        "set_id", "least_doc", F.coalesce("root", "uid").alias("root"))
    least = sets.groupBy("root").agg(F.min("least_doc").alias("component_id"))
    named = stored(sets.join(least, "root").select("set_id", "component_id", "root"), "components")
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "root").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id.

    Rows that are equal in doc_id and text count as one document. Texts without words all stay.
    """
    found = near_duplicates(docs, shingle_words)
    document = F.struct("doc_id", "text_key")
    alone = F.when(F.col("root").isNull(), document).alias("alone")
    keep = stored(found.groupBy("root", alone).agg(F.min(document).alias("least")).select(
        F.col("least.doc_id").alias("_doc"), F.col("least.text_key").alias("_key")), "kept-documents")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key"))
    return keyed.join(keep.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)
