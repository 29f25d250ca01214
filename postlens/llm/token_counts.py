"""Token counts that follow edits without encoding the whole text again.

A text's pre-tokens are kept in leaves of ``LEAF`` each, under a binary tree
whose nodes hold the sums of characters and tokens below them.  An edit finds
its leaves through the tree, encodes them again with as much context as decides
where their pre-tokens begin and end, and updates the sums above them.

``edits`` are non-overlapping spans of the original text with the text to put
there.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import flat
from postlens.llm.byte_bpe import SPLIT, ByteBPE, _tokenizer

LEAF = 64
# How a pre-token ends depends on the two after it at most, with one to spare.
CONTEXT = 3
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_MASK = "<email>"


class CountTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, text: str, bpe: ByteBPE) -> None:
        self.bpe = bpe
        self.encoded = 0
        tokens = SPLIT.findall(text)
        self.leaves = [tokens[i : i + LEAF] for i in range(0, len(tokens), LEAF)] or [[]]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.characters, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i in range(len(self.leaves)):
            self._count(i)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)
        self.encoded = 0

    def _count(self, leaf: int) -> None:
        tokens = self.leaves[leaf]
        self.characters[self.width + leaf] = sum(map(len, tokens))
        self.tokens[self.width + leaf] = sum(map(len, self.bpe.ids_of(tokens))) // 4
        self.encoded += self.characters[self.width + leaf]

    def _sum(self, node: int) -> None:
        for sums in (self.characters, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, first = 1, 0
        while node < self.width:
            node *= 2
            if place >= first + self.characters[node] and self.characters[node + 1]:
                first += self.characters[node]
                node += 1
        return node - self.width, first

    def edit(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters ``start:end``."""
        low, first = self.leaf_at(start)
        kept = 0
        while low and kept < CONTEXT:
            low -= 1
            first -= self.characters[self.width + low]
            kept += len(self.leaves[low])
        high = max(self.leaf_at(max(end - 1, start))[0], low)
        old = "".join(t for leaf in self.leaves[low : high + 1] for t in leaf)
        new = old[: start - first] + text + old[end - first :]
        while True:
            after, following = [], high + 1
            while following < len(self.leaves) and len(after) < CONTEXT:
                after += self.leaves[following]
                following += 1
            tokens, length = [], 0
            for token in SPLIT.findall(new + "".join(after)):
                if length >= len(new):
                    break
                tokens.append(token)
                length += len(token)
            if length == len(new):
                break
            # The last pre-token now reaches into the next leaf.
            high += 1
            new += "".join(self.leaves[high])
        slots = high - low + 1
        size = -(-len(tokens) // slots)
        changed = set()
        for i in range(slots):
            self.leaves[low + i] = tokens[i * size : (i + 1) * size]
            self._count(low + i)
            changed.add((self.width + low + i) // 2)
        while changed and max(changed):
            for node in changed:
                self._sum(node)
            changed = {node // 2 for node in changed if node > 1}


def email_edits(text: str) -> list[tuple[int, int, str]]:
    """The edits that mask every e-mail address."""
    return [(m.start(), m.end(), EMAIL_MASK) for m in EMAIL.finditer(text)] if "@" in text else []


def counts_after_edits(documents: DataFrame, definition: str, edits_of=email_edits) -> DataFrame:
    """(doc_id, n_tokens, n_edits, n_tokens_after, n_chars_encoded_again), one row per document.

    ``edits_of`` gives a text's edits; by default they mask e-mail addresses.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(definition)

    def count(text: str) -> tuple[int, int, int, int]:
        tree = CountTree(text, _tokenizer(broadcast.value))
        before, edits = tree.total, sorted(edits_of(text), reverse=True)
        for edit in edits:  # from the end, so that earlier places stay right
            tree.edit(*edit)
        return before, len(edits), tree.total, tree.encoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in flat.pieces(batch["body"]):
                rows = batch.slice(piece.first, len(piece))
                counts = zip(*[count(t or "") for t in rows["body"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *[pa.array(c, pa.int64()) for c in counts]], names)

    names = ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars_encoded_again"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:])
    return documents.select("doc_id", F.col("text").alias("body")).mapInArrow(run, schema)
