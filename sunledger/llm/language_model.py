"""Language-model scores by prediction by partial matching (PPM) over bytes.

The trie of byte contexts, up to five bytes long, is counted over the whole
corpus. A byte is predicted from the longest known context; where that context
has never been followed by it, an escape leads to the next shorter one, with
all symbols excluded that the longer context has already ruled out. The escape
estimate is half the number of distinct symbols that have followed a context.
Every context counts, however rare: tasks hold the costs of the most frequent
ones, and the others get theirs from the full counts by a join.

For comparison, each text also has the smoothed log-probability of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.words import text_blocks, words
from sunledger.session import shared_dir

ORDER = 5
# Every task holds about this many of the most frequent contexts with their next
# byte, and the words that have at least this share of all positions, which are
# at most its inverse. All others are looked up by a join.
HELD_GRAMS = 4_000_000
WORD_SHARE = 1 / 4_000_000
# Contexts shorter than this are so few that every task can hold them all. Longer
# ones are dealt out by their last bytes, so a context lies with all it escapes
# to, and at most 256**3 grams have the same ones, however large the corpus is.
SHORT = 3
_PART_GRAMS = 500_000

_EDGE = 0xFF  # before and after each text; UTF-8 never has it
_END_WORD = np.int64(-1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(context and byte in one number, text row) of each byte of the texts and of their ends."""
    n, rows = len(data), len(offsets) - 1
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(rows), lengths + ORDER + 1)
    framed = np.full(n + rows * (ORDER + 1), _EDGE, np.int64)
    framed[np.arange(n) + np.repeat(np.arange(rows) * (ORDER + 1) + ORDER, lengths)] = _LOWER[data]
    gram = np.zeros(len(framed) - ORDER, np.int64)
    for i in range(ORDER + 1):
        gram = (gram << 8) | framed[i : i + len(gram)]
    whole = row[: len(gram)] == row[ORDER:]
    return gram[whole], row[ORDER:][whole]


def _word_keys(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text row) of the words of lower-cased texts and of one end for each text."""
    found = words(offsets, data, fold_case=True)
    rows = len(offsets) - 1
    return np.append(found.hash.view(np.int64), np.full(rows, _END_WORD)), np.append(found.row, np.arange(rows))


def _suffix(order: int) -> int:
    """Mask for a byte and the `order` bytes before it."""
    return (1 << 8 * (order + 1)) - 1


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """(kind, key, n) of the grams (kind 0) and words (kind 1) of each run of texts."""
    for batch in batches:
        for _, offsets, data in text_blocks(batch.column("text")):
            for kind, keys in enumerate((_grams(offsets, data)[0] & _suffix(order), _word_keys(offsets, data)[0])):
                key, n = np.unique(keys, return_counts=True)
                yield pa.record_batch({"kind": pa.array(np.full(len(key), kind, np.int32)), "key": key, "n": n})


@dataclass
class Trie:
    """For each order, from 0: sorted grams, and the natural-log cost of a gram's last byte.

    `plain` is its log-probability in that context, `after` the same when the
    longer context has been escaped from, less the denominator that depends on
    that context; `escape` and `rest` describe contexts.
    """

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    total: list[np.ndarray]
    distinct: list[np.ndarray]
    excluded: list[np.ndarray]

    @staticmethod
    def build(grams: list[np.ndarray], counts: list[np.ndarray], shorter: Trie | None = None) -> Trie:
        """The trie of the given orders, which follow those of `shorter`."""
        below = shorter or Trie([], [], [], [], [], [])
        contexts, total, distinct, excluded = [*below.contexts], [*below.total], [*below.distinct], [*below.excluded]
        first_order = len(contexts)
        grams, counts = [*below.grams, *grams], [*below.counts, *counts]
        for order in range(first_order, len(grams)):
            gram, n = grams[order], counts[order]
            context, first = np.unique(gram >> 8, return_index=True)
            contexts.append(context)
            total.append(np.add.reduceat(n, first) if len(n) else n)
            distinct.append(np.diff(np.append(first, len(gram))))
            if order and len(gram):  # what the next shorter context counts of this context's symbols
                suffix = np.searchsorted(grams[order - 1], gram & _suffix(order - 1))
                excluded.append(np.add.reduceat(counts[order - 1][suffix], first))
            else:
                excluded.append(np.zeros(len(context), np.int64))
        return Trie(grams, counts, contexts, total, distinct, excluded)

    @staticmethod
    def count(keys: np.ndarray, n: np.ndarray, orders: range, shorter: Trie | None = None) -> Trie:
        """The trie of the given orders, from all grams of the last of them with their counts."""
        grams, counts = [], []
        for order in orders:
            gram, at = np.unique(keys & _suffix(order), return_inverse=True)
            grams.append(gram)
            counts.append(np.bincount(at, n, len(gram)).astype(np.int64))
        return Trie.build(grams, counts, shorter)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10-probability of the last byte of each gram after the bytes before it."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        gone_n, gone_q = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
        for order in range(len(self.grams) - 1, -1, -1):
            gram = grams[left] & _suffix(order)
            context, known = _find(self.contexts[order], gram >> 8)
            at, seen = _find(self.grams[order], gram)
            n = np.where(known, _take(self.total[order], context), 0) - gone_n[left]
            q = np.where(known, _take(self.distinct[order], context), 0) - gone_q[left]
            open_ = known & (q > 0)  # else nothing is left to predict here, and the escape is certain
            scale = np.log10(np.maximum(n, 1))
            hit = seen & open_
            out[left] += np.where(hit, np.log10(np.maximum(_take(self.counts[order], at), 1) - 0.5) - scale, np.where(open_, np.log10(np.maximum(q, 1) / 2) - scale, 0))
            if order:
                gone_n[left] = np.where(known, _take(self.excluded[order], context), 0)
                gone_q[left] = np.where(known, _take(self.distinct[order], context), 0)
            last_q = np.where(known, _take(self.distinct[order], context), 0)[~hit]
            left = left[~hit]
        out[left] -= np.log10(np.maximum(256 - last_q, 1)) if len(left) else 0
        return out


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return at, (sorted_keys[at] == keys) if len(sorted_keys) else np.zeros(len(keys), bool)


def _take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return values[at] if len(values) else np.zeros(len(at), np.int64)


@dataclass
class Model:
    """Contexts and words: what every task holds, and all counts as tables (key, n).

    `short` is the trie of the short contexts; `grams` are the frequent contexts
    with their next byte, and `costs` their log10-probabilities.
    """

    order: int
    short: Trie
    grams: np.ndarray
    costs: np.ndarray
    all_grams: DataFrame
    distinct_grams: int
    words: np.ndarray
    word_counts: np.ndarray
    all_words: DataFrame
    tokens: int
    distinct: int


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count contexts and words over every row of docs (text; NULL counts as empty)."""
    shared_dir(docs.sparkSession)
    schema = "kind int, key bigint, n bigint"
    counted = docs.select("text").mapInArrow(lambda batches: _count(batches, order), schema).groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint()
    all_grams = counted.where("kind = 0").select("key", "n")
    orders = range(min(order, SHORT - 1) + 1)
    last = all_grams.groupBy(F.col("key").bitwiseAND(_suffix(orders[-1])).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = Trie.count(last["key"].to_numpy(), last["n"].to_numpy(), orders)
    distinct_grams = all_grams.count()
    held = all_grams
    if distinct_grams > HELD_GRAMS:
        least = all_grams.agg(F.percentile_approx("n", 1 - HELD_GRAMS / distinct_grams, 10_000)).first()[0]
        held = all_grams.where(F.col("n") > least)
    context = F.shiftright("key", 8).alias("context")
    totals = all_grams.groupBy(context).agg(F.sum("n").alias("total"))
    held = held.select("key", "n", context).join(totals, "context").select("key", "n", "total").toArrow().sort_by("key")
    costs = np.log10(held["n"].to_numpy() - 0.5) - np.log10(held["total"].to_numpy())
    all_words = counted.where("kind = 1").select("key", "n")
    tokens, distinct = all_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = all_words.where(F.col("n") >= tokens * WORD_SHARE).toArrow().sort_by("key")
    return Model(order, short, held["key"].to_numpy(), costs, all_grams, distinct_grams, frequent["key"].to_numpy(), frequent["n"].to_numpy(), all_words, tokens, distinct)


def _gram_costs(wanted: DataFrame, model: Model) -> DataFrame:
    """(key, cost): log10-probability of the last byte of each distinct gram of wanted (key), from all counts."""
    short, order = wanted.sparkSession.sparkContext.broadcast(model.short), model.order
    parts = 4 * int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")) + model.distinct_grams // _PART_GRAMS
    part = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND((1 << 8 * SHORT) - 1)), F.lit(parts)).alias("part")

    def run(known: pa.Table, asked: pa.Table) -> pa.Table:
        keys = asked["key"].to_numpy()
        cost = np.zeros(0)
        if len(keys):
            cost = Trie.count(known["key"].to_numpy(), known["n"].to_numpy(), range(SHORT, order + 1), short.value).log10(keys)
        return pa.table({"key": keys, "cost": cost})

    known, asked = model.all_grams.select(part, "key", "n"), wanted.distinct().select(part, "key")
    return known.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(run, "key bigint, cost double")


def _by_row(known: np.ndarray, row: np.ndarray, keys: np.ndarray, rows: int) -> pa.ListArray:
    """The keys that are not known, as a list for each text row."""
    row, keys = row[~known], keys[~known]
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=rows))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[np.argsort(row, kind="stable")]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (log10) of every row of docs.

    Tokens are lower-cased words and one end; n_known of them occur in the
    training texts. Empty and NULL texts are an end only. Repeated rows are
    scored each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.grams, model.costs, model.words, model.word_counts))
    order = model.order

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, costs, known, counts = shared.value
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text")):
                rows = len(offsets) - 1
                gram, row = _grams(offsets, data)
                gram, at = np.unique(gram & _suffix(order), return_inverse=True)
                place, found = _find(held, gram)
                score = np.bincount(row, np.where(found, costs[place] if len(costs) else 0.0, 0.0)[at], rows)
                rare_grams = _by_row(found[at], row, gram[at], rows)
                key, row = _word_keys(offsets, data)
                at, frequent = _find(known, key)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, rows), "n_tokens": np.bincount(row, minlength=rows),
                    "n_frequent": np.bincount(row[frequent], minlength=rows), "score": score,
                    "frequent_score": np.bincount(row[frequent], np.log10(counts[at[frequent]] + 0.5) if len(counts) else None, rows).astype(float),
                    "rare": _by_row(frequent, row, key, rows), "rare_grams": rare_grams,
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, n_frequent bigint, score double, frequent_score double, rare array<bigint>, rare_grams array<bigint>"
    scored = docs.select("doc_id", "text").mapInArrow(run, schema).checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(model.all_words, "key")
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("rare_score"))
    )
    grams = scored.select("row", F.explode("rare_grams").alias("key"))
    gram_costs = grams.join(_gram_costs(grams.select("key"), model), "key").groupBy("row").agg(F.sum("cost").alias("rare_gram_score"))
    scale = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    n_rare, rare_score = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare_score", F.lit(0.0))
    base = F.col("frequent_score") + F.size("rare") * math.log10(0.5) + rare_score - F.col("n_tokens") * scale
    return scored.join(rare, "row", "left").join(gram_costs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + n_rare).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("score") + F.coalesce("rare_gram_score", F.lit(0.0))).alias("score"),
    )
