"""N-gram Jaccard join by chosen paths.

A text is the set of its five-word shingles. Each run splits all sets on a
sampled token, a minimum hash, that the sets of a bucket share; buckets that are
still large are split again on another. Similar sets choose the same path with a
probability that depends on their similarity alone, so a fixed number of runs
finds nearly all of them. Small buckets are compared by brute force. Sets that
may belong together are then compared exactly, over all their shingles, a few
hundred at a time, and only links that join two classes leave a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.components import components
from sunledger.llm.words import grams, mix, text_blocks, words
from sunledger.session import shared_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
TOKENS = 64  # minimum hashes of a set
DEPTH = 3
BUCKET = 200
CELL = 256
# Estimated similarity at which sets of a bucket are passed on to the exact
# comparison: over three standard errors below the threshold.
_LIKELY = SIMILARITY - 3.2 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)

_SEEDS = np.random.default_rng(31).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (hash, text row) of the shingles; a text of fewer words is one shingle."""
    found = words(offsets, data)
    hashes, rows = grams(found, WORDS)
    count = np.bincount(found.row, minlength=len(offsets) - 1)
    short = count[found.row] < WORDS
    if short.any():
        row, first = np.unique(found.row[short], return_index=True)
        place = np.arange(short.sum()) - np.repeat(first, np.diff(np.append(first, short.sum())))
        hashes = np.append(hashes, mix(np.add.reduceat(mix(found.hash[short] + place.astype(np.uint64)), first)))
        rows = np.append(rows, row)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    return hashes[new], rows[new]


def _describe(batches: Iterator[pa.RecordBatch], runs: int) -> Iterator[pa.RecordBatch]:
    """Per text with words: two sums that name its set, its minimum hashes and its path in each run."""
    for batch in batches:
        for first, offsets, data in text_blocks(batch.column("text")):
            hashes, rows = _shingles(offsets, data)
            if not len(rows):
                continue
            row, start = np.unique(rows, return_index=True)
            low = np.empty((len(row), TOKENS), np.uint32)
            for i, seed in enumerate(_SEEDS):
                low[:, i] = np.minimum.reduceat((hashes ^ (hashes >> np.uint64(32))) * seed >> np.uint64(32), start)
            paths = np.empty((len(row), runs, DEPTH), np.uint64)
            for run in range(runs):
                path = np.full(len(row), run + 1, np.uint64)
                for depth in range(DEPTH):
                    token = (mix(path) % np.uint64(TOKENS)).astype(np.int64)  # sampled by the bucket, so shared in it
                    path = mix(path * np.uint64(3) + low[np.arange(len(row)), token])
                    paths[:, run, depth] = path
            nest = lambda flat, width: pa.FixedSizeListArray.from_arrays(flat, width).cast(pa.list_(pa.int64()))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(first).take(pa.array(row)),
                "set_a": np.add.reduceat(hashes, start).view(np.int64), "set_b": np.add.reduceat(mix(hashes), start).view(np.int64),
                "tokens": pa.array([x.tobytes() for x in low], pa.binary()),
                "paths": nest(pa.array(paths.reshape(-1).view(np.int64)), runs * DEPTH),
            })


def _trees(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links (i, j) of a symmetric matrix that suffice to hold its connected parts together."""
    left, out = np.ones(len(similar), bool), []
    for root in range(len(similar)):
        if not left[root]:
            continue
        left[root], reached = False, [root]
        while reached:
            i = reached.pop()
            new = np.flatnonzero(similar[i] & left)
            left[new] = False
            out += [(i, j) for j in new.tolist()]
            reached += new.tolist()
    return out


def _bucket_links(bucket: pa.Table) -> pa.Table:
    """Links between the likely similar sets of a small bucket; a larger one is held together whole."""
    bucket = bucket.sort_by("set_id")  # links then lead to the smallest id, the same in every run
    ids = bucket["set_id"].to_numpy()
    if len(ids) > 4 * BUCKET:
        pairs = [(0, j) for j in range(1, len(ids))]
    else:
        low = np.frombuffer(b"".join(bucket["tokens"].to_pylist()), np.uint32).reshape(len(ids), TOKENS)
        pairs = _trees(np.stack([(low == x).mean(axis=1) >= _LIKELY for x in low]))
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def _compare(cell: pa.Table) -> pa.Table:
    """Exact similarity within a cell, or between its two halves: links that join classes, and link counts (b NULL)."""
    cell = cell.sort_by("set_id")
    side, ids, copies = (cell[c].to_numpy() for c in ("side", "set_id", "copies"))
    hashes, rows = [], []
    for first, offsets, data in text_blocks(cell["text"]):
        h, r = _shingles(offsets, data)
        hashes.append(h)
        rows.append(r + first)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    size = np.bincount(rows, minlength=len(ids))
    _, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column, rows = np.unique(column[shared], return_inverse=True)[1], rows[shared]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        block = np.zeros((len(ids), 8192), np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        common += block @ block.T
    similar = common >= SIMILARITY * (size[:, None] + size[None] - common) - 1e-3
    np.fill_diagonal(similar, False)
    if side.any():
        similar &= side[:, None] != side[None]
    a, b = np.array(_trees(similar), np.int64).reshape(-1, 2).T
    links = similar @ copies
    return pa.table({
        "a": np.append(ids[a], ids), "b": pa.array(np.append(ids[b], ids), mask=np.append(np.zeros(len(b), bool), np.ones(len(ids), bool))),
        "links": np.append(np.zeros(len(a), np.int64), links),
    })


def join(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of every row of docs.

    Documents whose shingle sets have a Jaccard similarity of 0.8 or more are
    linked; n_links counts the documents linked to this one, copies included.
    Linked documents form a class, named by its smallest id. Texts of one to
    four words match equal texts only; NULL texts and texts without words are
    classes of their own. Rows without an id are left out.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    # A pair at the threshold shares a whole path in a run with this probability at least.
    runs = math.ceil(math.log(1 - recall) / math.log(1 - SIMILARITY**DEPTH))
    schema = "doc_id bigint, set_a bigint, set_b bigint, tokens binary, paths array<bigint>"
    described = docs.mapInArrow(lambda batches: _describe(batches, runs), schema).checkpoint()
    key = ["set_a", "set_b"]
    sets = described.groupBy(*key).agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies")).checkpoint()
    first = described.join(sets.select("set_id"), described["doc_id"] == sets["set_id"]).select("set_id", "tokens", "paths")

    steps = first.select("set_id", "tokens", F.explode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * DEPTH + 1, F.lit(DEPTH)))).alias("path"))
    leaves, left = None, steps
    for depth in range(DEPTH):
        left = left.withColumn("bucket", F.col("path")[depth])
        sizes = left.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        sized = left.join(sizes, "bucket").checkpoint()
        done = sized if depth == DEPTH - 1 else sized.where(F.col("n") <= BUCKET)
        leaves = done.select("bucket", "set_id", "tokens") if leaves is None else leaves.unionByName(done.select("bucket", "set_id", "tokens"))
        left = sized.where(F.col("n") > BUCKET).drop("n")
    likely = components(leaves.groupBy("bucket").applyInArrow(_bucket_links, "a bigint, b bigint"))

    # Members of a class in cells of CELL; each pair of cells of a class is compared once.
    sizes = likely.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    members = likely.join(sizes, "component").withColumn("cell", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int"))
    members = members.join(sets, members["node"] == sets["set_id"]).select("component", "cells", "cell", "set_id", "copies")
    texts = members.join(docs.withColumnRenamed("doc_id", "set_id"), "set_id")
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other")
    paired = texts.select("*", other).select(
        "component", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"),
        ((F.col("cell") > F.col("other"))).cast("int").alias("side"), "set_id", "copies", "text",
    )
    found = paired.groupBy("component", "low", "high").applyInArrow(_compare, "a bigint, b bigint, links bigint").checkpoint()
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "set_id")
    named = sets.join(classes, "set_id", "left").join(counts, "set_id", "left").select(
        *key, F.coalesce("component", "set_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    placed = described.select("doc_id", *key).join(named, key).select("doc_id", "class_id", "n_links")
    return docs.select("doc_id").join(placed, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one document of each class: the one with the smallest id. Rows without an id stay."""
    later = join(docs).where("class_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
