"""Byte-level BPE over Arrow batches, with the tokenizers library.

Byte-level BPE writes each byte as one printable character and merges those
characters.  ``encode`` splits a text into pre-tokens, encodes every pre-token
that its task meets for the first time with the library, and puts the text's
ids together from those.  ``decode`` reverses the byte table.

The tokenizer is a ``tokenizers`` file (JSON).  It is read once by the caller
and sent to the tasks, so executors need no copy.  Special tokens are never
made: their strings are ordinary text.  Null and empty texts have no ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import flat

# Contractions, words, numbers and other runs, each with the space before it; then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for texts of ASCII characters only, in the faster module.
ASCII_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
# Pre-tokens whose ids a task remembers at most (some 150 bytes each), and how many of the first, which are mostly
# frequent ones, it keeps when there are more.
REMEMBERED, LASTING = 200_000, 100_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_tokenizer(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


class ByteBPE:
    """A tokenizer that remembers the ids of the pre-tokens it has met."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.known: dict[str, bytes] = {}
        characters = byte_characters()
        self.written = dict(enumerate(characters))
        byte_of = {c: b for b, c in enumerate(characters)}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        self.token_lengths = np.array([len(t) for t in self.token_bytes], dtype=np.int64)

    def ids_of(self, tokens: list[str]) -> list[bytes]:
        """The ids of each pre-token, as the bytes of 32-bit integers."""
        new = list(set(tokens).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = dict(islice(self.known.items(), LASTING))
                new = list(set(tokens).difference(self.known))
            for token in new:
                written = token.encode().decode("latin-1").translate(self.written)
                self.known[token] = array("i", [t.id for t in self.model.tokenize(written)]).tobytes()
        return list(map(self.known.__getitem__, tokens))

    def encode(self, text: str) -> np.ndarray:
        split = ASCII_SPLIT if text.isascii() else SPLIT
        return np.frombuffer(b"".join(self.ids_of(split.findall(text))), dtype=np.int32)

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """First character of each token; a token that begins inside a character counts from that character."""
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.token_lengths[ids]) - self.token_lengths[ids]].astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBPE:
    return ByteBPE(definition)


def encode(documents: DataFrame, definition: str, key: str = "doc_id", offsets: bool = False) -> DataFrame:
    """The token ids of every whole text: (key, ids), and with ``offsets`` the tokens' first characters.

    ``definition`` is what ``read_tokenizer`` returned.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(broadcast.value)
        for batch in batches:
            for piece in flat.pieces(batch["body"]):
                texts = [t or "" for t in batch["body"].slice(piece.first, len(piece)).to_pylist()]
                ids = [bpe.encode(t) for t in texts]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                columns = [batch["key"].slice(piece.first, len(piece)), pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if offsets:
                    starts = np.concatenate([bpe.offsets(t, i) for t, i in zip(texts, ids)])
                    columns.append(pa.ListArray.from_arrays(ends, starts))
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "offsets"][: len(columns)])

    kind = documents.schema[key].dataType.simpleString()
    schema = f"key {kind}, ids array<int>" + ", offsets array<int>" * offsets
    return (
        documents.select(F.col(key).alias("key"), F.col("text").alias("body"))
        .mapInArrow(run, schema)
        .withColumnRenamed("key", key)
    )


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with its ``ids`` turned back: adds ``decoded``, the exact bytes.

    Ids cut from a longer text may begin or end inside a character; the bytes
    hold the part that is there.  ``decoded_text`` turns them into a string.
    """
    broadcast = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(broadcast.value)
        for batch in batches:
            ids = batch["ids"]
            step = 500
            for first in range(0, len(ids), step):
                part = batch.slice(first, step)
                texts = [bpe.decode(i or []) for i in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def decoded_text(decoded: bytes) -> str:
    """The characters of decoded bytes; a character cut at either end becomes U+FFFD."""
    return decoded.decode("utf-8", errors="replace")
