"""Mixing of sources to target weights, in blocks of words.

The texts of each source, in hashed order, form one long row of words that is
cut into blocks of one length. How many blocks each output shard takes from
each source is a multinomial draw that leaves the source's total as planned. A
source's slots are numbered through all shards and mapped to its blocks by a
pseudorandom permutation, a new one for each pass over the source, so every
block is taken once before any is taken again. Slots and texts meet in one join
on source and block, whose keys are all of similar size.

Everything random follows from the seed, so a lost task gives the same blocks
again, and so does another run.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.words import mix as scramble
from sunledger.session import shared_dir

# Words of a block: short, so that small sources come close to their targets.
BLOCK = 64
SHARD_BLOCKS = 4096
# Words taken of all sources together, and of each source at most, per word it has.
SHARE, MOST = 1.5, 2.0

_WORD = r"[^\x20\x09-\x0D]+"
_CELL_ROWS = 2_000


def target_words(sizes: Mapping, weights: Mapping, share: float = SHARE, most: float = MOST) -> dict:
    """Words to take of each source: a share of all words by weight, at most `most` times the source's own.

    What a source cannot give is shared by weight among those that can give more.
    """
    targets = {}
    open_sources = set(sizes)
    while open_sources:
        left = share * sum(sizes.values()) - sum(targets.values())
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by key, sends each index."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):  # a Feistel network permutes a power of two; what leaves the range goes on
        left, right = out[todo] >> half, out[todo] & low
        for step in range(4):
            left, right = right, left ^ (scramble(right + np.uint64((key * 4 + step) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shard_counts(shard: int, shards: int, quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(blocks of each source in earlier shards, blocks in this one); over all shards they add up to quotas.

    Each block falls on a shard at random. Halving the shards again and again
    gives one shard's counts without those of the others.
    """
    low, high, before, left = 0, shards, np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        lower = np.random.default_rng([seed, low, high]).binomial(left, (middle - low) / (high - low))
        if shard < middle:
            high, left = middle, lower
        else:
            low, before, left = middle, before + lower, left - lower
    return before, left


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words) of each row; NULL text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("size"))


def source_sizes(rows: DataFrame) -> dict[str | None, int]:
    """Words of each source, by code point, NULL last: one number per source."""
    found = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    return dict(sorted(found.items(), key=lambda item: (item[0] is None, item[0] or "")))


def locate(rows: DataFrame, targets: Mapping, sizes: Mapping) -> DataFrame:
    """rows with source_id, source_size, target, and start: the words of the source before this text.

    Running sums are taken in cells of about 2,000 rows and continued over
    the cells' totals, so that no source is summed in one task.
    """
    names = [(i, s, sizes[s], float(targets[s])) for i, s in enumerate(sizes)]
    known = rows.sparkSession.createDataFrame(names, "source_id int, name string, source_size bigint, target double")
    cells = max(1, -(-rows.count() // _CELL_ROWS))
    rows = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)))
    earlier = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = rows.groupBy("source_id", "cell").agg(F.sum("size").alias("size"))
    first = totals.select("source_id", "cell", earlier(Window.partitionBy("source_id").orderBy("cell")).alias("first"))
    within = rows.withColumn("start", earlier(Window.partitionBy("source_id", "cell").orderBy("doc_id", "size")))
    return within.join(first, ["source_id", "cell"]).withColumn("start", F.col("start") + F.col("first")).drop("cell", "first")


def draw(spark, targets: Mapping, sizes: Mapping, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """(shard, position, source_id, block) for every place of the mix."""
    blocks = [-(-size // block) for size in sizes.values()]
    quotas = np.array([round(targets[s] * b / sizes[s]) if b else 0 for s, b in zip(sizes, blocks)], np.int64)
    shards = max(1, -(-int(quotas.sum()) // shard_blocks))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, taken = shard_counts(int(shard), shards, quotas, seed)
                found = [np.zeros(0, np.int64)]
                for source in np.flatnonzero(taken):
                    slots, size = np.arange(before[source], before[source] + taken[source]), blocks[source]
                    for turn in range(int(slots[0]) // size, int(slots[-1]) // size + 1):
                        found.append(permuted(slots[slots // size == turn] % size, size, (seed * 1000 + turn) * len(blocks) + int(source)))
                order = np.random.default_rng([seed, int(shard)]).permutation(int(taken.sum()))
                yield pd.DataFrame({"shard": shard, "position": order, "source_id": np.repeat(np.arange(len(taken)), taken), "block": np.concatenate(found)})

    return spark.range(shards).mapInPandas(places, "shard bigint, position bigint, source_id int, block bigint")


def mix(located: DataFrame, targets: Mapping, sizes: Mapping, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """The mix as pieces of texts: shard, position in it, source_id, block, doc_id, start, first word and words.

    The pieces of a block, by start, fill its position. doc_id and start name a
    row of located, first counts from the text's first word. Texts without
    words have no pieces; repeated rows count each.
    """
    end = F.col("start") + F.col("size")
    covered = F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))
    texts = located.where("size > 0").select("source_id", "doc_id", "start", "size", F.explode(covered).alias("block"))
    begin = F.greatest("start", F.col("block") * block)
    pieces = texts.select(
        "source_id", "block", "doc_id", "start", (begin - F.col("start")).alias("first"),
        (F.least(end, (F.col("block") + 1) * block) - begin).alias("words"),
    )
    places = draw(located.sparkSession, targets, sizes, block, shard_blocks, seed)
    # Both sides grow with the texts; the planner cannot know how many places a shard has.
    return places.hint("merge").join(pieces, ["source_id", "block"])


def taken_words(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """doc_id, size, source_size, target and taken of every row of docs: how often the mix takes its words.

    weights: of the sources in order of their names, repeating, NULL last. An
    empty table gives an empty one.
    """
    shared_dir(docs.sparkSession)
    rows = measure(docs).checkpoint()
    sizes = source_sizes(rows)
    targets = target_words(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)})
    located = locate(rows, targets, sizes).checkpoint()
    taken = mix(located, targets, sizes).groupBy("source_id", "start").agg(F.sum("words").alias("taken"))
    whole = located.where("size > 0").join(taken, ["source_id", "start"], "left").unionByName(located.where("size = 0"), allowMissingColumns=True)
    return whole.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
