"""Packing: documents as token ids in sequences of a fixed length, with little padding.

Each document is encoded and closed with an end id. Documents longer than a
sequence are first cut into full windows; what is left over is packed by
best-fit decreasing: a segment tree indexed by remaining capacity finds the
tightest open window. Spark moves only piece lengths, never the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm.encoding import load_encoding
from sunledger.session import shared_dir

SEQUENCE_TOKENS = 1024
END_ID = 0
# Documents packed together in one task: enough for next to no padding.
GROUP_DOCUMENTS = 20_000

_PIECE = "start bigint, length bigint, ids_crc32 bigint"


def _encoder(ranks: str) -> Callable[[str], np.ndarray]:
    """Ids of a text. Very long runs of white space exhaust the fast encoder's pattern; the other one has no such limit."""
    fast = load_encoding(ranks)
    other: list[Tokenizer] = []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not other:
                other.append(Tokenizer.from_file(f"{os.path.splitext(ranks)[0]}.json"))
            return np.array(other[0].encode(text, add_special_tokens=False).ids)

    return encode


def _pieces(batches: Iterator[pa.RecordBatch], ranks: str, length: int) -> Iterator[pa.RecordBatch]:
    encode = _encoder(ranks)
    end = np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        rows: list[list[int]] = [[], [], [], [], []]
        ids = batch.column("doc_id")
        at = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            tokens = encode(text or "").astype("<u4").tobytes() + end
            n = len(tokens) // 4
            for start in range(0, n, length):
                piece = tokens[4 * start : 4 * (start + length)]
                at.append(i)
                for column, value in zip(rows, (start, len(piece) // 4, zlib.crc32(piece), n)):
                    column.append(value)
        names = ("start", "length", "ids_crc32", "doc_tokens")
        yield pa.record_batch({"doc_id": ids.take(pa.array(at, pa.int64())), **{k: pa.array(v, pa.int64()) for k, v in zip(names, rows)}})


class OpenWindows:
    """Windows by remaining capacity; finds one with the least capacity that still fits a length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(window, its capacity) of the tightest fit, which is then no longer open."""
        count, node = self.count, length + self.leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):  # up, until a subtree to the right has windows
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity

    def _add(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, offset in it) of each length, the longest placed first; ties keep their order."""
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, made = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, made = (made, capacity), made + 1
        window[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            tree.put(found[0], found[1] - length)
    return window, offset


def pack(docs: DataFrame, ranks: str, length: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    doc_id; start, length: the piece's ids within the document; ids_crc32: of
    those ids as little-endian unsigned 32-bit numbers; doc_tokens: ids of the
    document with the end id; sequence_id; offset: the piece's place there,
    without gaps from 0. ranks: path of the
    vocabulary's rank file, the same on every executor, with the vocabulary's
    .json file beside it.

    NULL and empty texts are a single end id, repeated rows are packed each
    for itself, and an empty table gives no pieces.
    """
    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {_PIECE}, doc_tokens bigint"
    pieces = docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, ranks, length), schema).checkpoint()
    groups = max(1, round(pieces.count() / group_documents))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        window, offset = best_fit_decreasing(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=rows["pack_group"].to_numpy() + groups * window, offset=offset).drop(columns="pack_group")

    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.withColumn("pack_group", spread).groupBy("pack_group").applyInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
