"""Quality classifier: logistic regression over hashed word n-grams, trained
with follow-the-regularised-leader (FTRL-proximal) updates.

A text becomes the relative frequencies of hashed features: its words, word
pairs, the shapes of its words (first and last byte by kind) and a mark for
each word pair that the text has used before, which is what repetitive junk
has in common whatever its words are. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sunledger.llm.words import grams, mix, text_blocks, words

BUCKET_BITS = 20
# Texts used to fit the model: the labelled rows that come first in hash order.
# A linear model over hashed n-grams gains little from more.
MAX_TRAINING_TEXTS = 20_000


@dataclass(frozen=True)
class Ftrl:
    """Step size, its smoothing, L1 and L2 strength, and passes over the rows."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.1
    passes: int = 3


# Texts handled at once; their features need some 100 bytes for each byte.
BLOCK_BYTES = 1 << 19

_KIND = np.arange(256, dtype=np.uint64)  # punctuation counts as itself
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 65, 97, 48, 97
_SCALE = 8.0


def _features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text row, value) of every feature of one block of texts."""
    found = words(offsets, data)
    n = np.bincount(found.row, minlength=len(offsets) - 1)
    pairs, pair_rows = grams(found, 2)
    shape = mix(_KIND[data[found.start]] * np.uint64(256) + _KIND[data[found.end - 1]] + np.uint64(1 << 20))
    order = np.lexsort((pairs, pair_rows))
    again = (pairs[order][1:] == pairs[order][:-1]) & (pair_rows[order][1:] == pair_rows[order][:-1])
    repeats = pair_rows[order][1:][again]
    shift = np.uint64(64 - BUCKET_BITS)
    hashes = np.concatenate([found.hash, pairs, shape, np.full(len(repeats), mix(np.ones(1, np.uint64))[0])])
    rows = np.concatenate([found.row, pair_rows, found.row, repeats])
    return (hashes >> shift).astype(np.int64), rows, _SCALE / np.maximum(n, 1)[rows]


def _fit(batches: Iterator[pa.RecordBatch], ftrl: Ftrl) -> Iterator[pa.RecordBatch]:
    """Follow the regularised leader over all rows of the task; returns the non-zero weights."""
    examples = []
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for first, offsets, data in text_blocks(batch.column("text"), BLOCK_BYTES):
            bucket, row, value = _features(offsets, data)
            keys, at = np.unique(row * (1 << BUCKET_BITS) + bucket, return_inverse=True)
            sums = np.bincount(at, weights=value, minlength=len(keys)).astype(np.float32)
            cut = np.searchsorted(keys, np.arange(len(offsets)) << BUCKET_BITS)
            buckets = (keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
            examples += [(buckets[a:b], sums[a:b], labels[first + i]) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:]))]
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last entry is the intercept
    order = np.random.default_rng(5)

    def weight(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - ftrl.l1, 0)
        return -shrunk / ((ftrl.beta + np.sqrt(n[at])) / ftrl.alpha + ftrl.l2)

    for _ in range(ftrl.passes if examples else 0):
        for i in order.permutation(len(examples)):
            bucket, value, label = examples[i]
            at, x = np.append(bucket, size), np.append(value, np.float32(1))
            w = weight(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ftrl.alpha * w
            n[at] += g * g
    w = weight(np.arange(size + 1))
    used = np.flatnonzero(w)
    yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "weight": pa.array(w[used], pa.float64())})


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, ftrl: Ftrl = Ftrl()) -> np.ndarray:
    """Weights (the intercept last) learned from labels (doc_id, quality 0 or 1).

    At most `max_texts` labelled texts are used, chosen by a hash of their id,
    so one task holds them. Rows with a NULL label are left out and a NULL text
    counts as empty; with no labelled row every score is 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_texts)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .repartition(1)
        .sortWithinPartitions("doc_id")
        .select("text", "label")
        .mapInArrow(lambda batches: _fit(batches, ftrl), "bucket int, weight double")
        .toPandas()
    )
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    weights[rows["bucket"].to_numpy(np.int64)] = rows["weight"].to_numpy()
    return weights


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    out = np.empty(len(texts))
    for first, offsets, data in text_blocks(texts, BLOCK_BYTES):
        bucket, row, value = _features(offsets, data)
        rows = len(offsets) - 1
        margin = weights[-1] + np.bincount(row, weights=weights[bucket] * value, minlength=rows)
        out[first : first + rows] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    return out


def score(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """docs with the probability that a text is good; empty and NULL texts score by the intercept.

    A column of docs that already has the name is replaced.
    """
    docs = docs.drop(column)
    schema = StructType([*docs.schema, StructField(column, DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # 4 MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(column, pa.array(_scores(batch.column("text"), shared.value), pa.float64()))

    return docs.mapInArrow(run, schema)
