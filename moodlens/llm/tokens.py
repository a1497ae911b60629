"""Byte-level BPE through tables of distinct words.

The words of the texts are split off, each distinct word of a batch is encoded once, and its ids
are put back at every position of the word. Decoding looks each id up in the table of pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import return_memory

# Unicode's White_Space characters.
SPACE = "".join(map(chr, (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                          0x205F, 0x3000)))
# A word with the blanks before it. A byte-level tokenizer never joins a character with a blank after it.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
MOST_WORDS = 200_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTable(dict):
    """Words and their ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def add(self, words: set) -> None:
        if len(self) + len(words) > MOST_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        for i in range(0, len(new), 4096):
            part = new[i:i + 4096]
            for word, code in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[word] = np.array(code.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def word_table(definition: str) -> WordTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTable(definition)


@lru_cache(maxsize=2)
def piece_table(definition: str) -> list[bytes]:
    """The bytes of each id. Printable bytes stand for themselves in a byte-level vocabulary; the
    others, in order, for the characters from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    tokenizer = word_table(definition).tokenizer
    tokens = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]
    return [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]


def encode_texts(texts: Iterable[str], table: WordTable, batch_chars: int = 500_000) -> list[bytes]:
    """Ids of each text. Texts are taken together until they have ``batch_chars`` characters."""
    out, held, chars = [], [], 0

    def flush():
        table.add(set().union(*held))
        out.extend(b"".join(map(table.__getitem__, words)) for words in held)

    for text in texts:
        held.append(PIECE.findall(text))
        chars += len(text)
        if chars >= batch_chars:
            flush()
            held, chars = [], 0
    if held:
        flush()
    return out


def encode(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in the binary column ``out``.

    The ids are those of the tokenizers library without added special tokens, each as a
    little-endian unsigned 32-bit integer. Null counts as an empty text, which has no ids.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        codes = pa.array(encode_texts((t.as_py() or "" for t in texts), word_table(definition.value)), pa.binary())
        return_memory()
        return codes

    # Else Spark would run it once for every use of its result.
    return docs.withColumn(out, ids.asNondeterministic()(text))


def decode_ids(codes: Iterable[bytes | None], pieces: list[bytes]) -> list[str]:
    """The texts of byte strings of token ids; bytes that are no UTF-8 become U+FFFD."""
    return [b"".join(map(pieces.__getitem__, np.frombuffer(c or b"", dtype="<u4").tolist())).decode("utf-8", "replace")
            for c in codes]


def decode(docs: DataFrame, tokenizer_file: str | None = None, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text of the binary column ``ids``, special tokens included."""
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        pieces = docs.sparkSession.sparkContext.broadcast(piece_table(file.read()))

    @F.pandas_udf("string")
    def texts(codes: pd.Series) -> pd.Series:
        return pd.Series(decode_ids(codes, pieces.value), dtype=object)

    return docs.withColumn(out, texts(ids))


def round_trip(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` as of ``encode`` and ``decoded`` as of ``decode``, in place of ``text``.

    Both are made by the same Python worker, which takes half the memory of one after the other.
    Columns named ids or decoded are replaced.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, piece_table(definition)))

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        definition, pieces = shared.value
        codes = encode_texts([t or "" for t in texts], word_table(definition))
        return pd.DataFrame({"ids": pd.Series(codes, dtype=object), "decoded": pd.Series(decode_ids(codes, pieces), dtype=object)})

    names = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    return docs.select(*names, both.asNondeterministic()(text).alias("_coded")).select(*names, "_coded.ids", "_coded.decoded")
