"""Removes passages that occur earlier in the corpus, found with suffix arrays.

A byte goes if it lies in a string of 100 bytes that also starts earlier. Two
such strings have the same least 20-byte hash at the same place. With the 40 bytes
before or after it, whichever the string is sure to hold, it is an anchor. Texts
are cut into regions around anchors, and only regions that share one can hold equal strings. Regions that repeat as a whole are matched by their hash. The
others meet in shards, each with a suffix array built by induced sorting; strings
with a common prefix of 100 bytes are neighbours there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sunledger.llm.suffix_arrays import common_prefixes, suffix_array
from sunledger.llm.words import LETTERS, mix, power_tables, text_blocks
from sunledger.session import shared_dir

LENGTH = 100
# Shared anchors are sent to all tasks up to this number (8 bytes each), and looked up by a shuffle join beyond.
BROADCAST_ANCHORS = 8_000_000
# Texts and regions handled at once. Each byte needs some 100 bytes of arrays, or 250 in a suffix array.
BLOCK_BYTES = 1 << 19
SHARD_BYTES = 400_000
# An anchor with more different regions than this is compared string by string, through mergeable aggregates.
BUSY_REGIONS = 5_000

_GRAM = 20
_SPAN = LENGTH - _GRAM + 1
_SIDE = (LENGTH - _GRAM) // 2


def _regions(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, after) of each region: its first and last strings of 100 bytes start at first and after - 1."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = power_tables(n)
    total = np.append(np.uint64(0), np.cumsum(LETTERS[data] * up[:n], dtype=np.uint64))
    gram = mix((total[_GRAM:] - total[:-_GRAM]) * down[: n - _GRAM + 1])
    bits = np.uint64(31)  # for the place in the block, the same for all texts
    least = (gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64)  # ties go to the leftmost
    width = 1
    while 2 * width <= _SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n - LENGTH + 1], least[_SPAN - width :][: n - LENGTH + 1])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = start + LENGTH <= offsets[row + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first = np.flatnonzero(new & whole)
    edges = np.append(np.flatnonzero(new | ~whole), len(anchor))
    after = edges[np.searchsorted(edges, first, side="right")]
    # Strings that start early enough before the least hash hold the bytes before it, the others those after it.
    least_at = anchor[first]
    turn = np.clip(least_at - _SIDE + 1, first, after)
    key_at = np.concatenate([np.maximum(least_at - _SIDE, 0), least_at])
    first, after = np.concatenate([first, turn]), np.concatenate([turn, after])
    some = first < after
    key_at, first, after = key_at[some], first[some], after[some]
    return mix((total[key_at + _GRAM + _SIDE] - total[key_at]) * down[key_at]).view(np.int64), first, after


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, offsets, data in text_blocks(batch.column("text"), BLOCK_BYTES):
            anchor, n = np.unique(_regions(offsets, data)[0], return_counts=True)
            yield pa.record_batch({"anchor": anchor, "n": n})


def _texts(batches: Iterator[pa.RecordBatch], wanted: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Regions as rows, of the wanted anchors if given."""
    for batch in batches:
        for row0, offsets, data in text_blocks(batch.column("text"), BLOCK_BYTES):
            anchor, first, after = _regions(offsets, data)
            if wanted is not None and len(wanted.value):
                at = np.minimum(np.searchsorted(wanted.value, anchor), len(wanted.value) - 1)
                known = wanted.value[at] == anchor
                anchor, first, after = anchor[known], first[known], after[known]
            row = np.searchsorted(offsets, first, side="right") - 1
            raw = data.tobytes()
            yield pa.record_batch({
                "anchor": anchor, "doc_id": batch.column("doc_id").take(pa.array(row + row0)), "start": first - offsets[row],
                "region": pa.array([raw[a : b + LENGTH - 1] for a, b in zip(first.tolist(), after.tolist())], pa.binary()),
            })


def _runs(doc: np.ndarray, start: np.ndarray) -> pa.Table:
    """Strings that go, as stretches of bytes (start, stop) of their documents."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[: len(doc)]
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.zeros(0, np.int64)
    return pa.table({"doc_id": doc[new], "start": start[new], "stop": start[last] + LENGTH})


def _likely_repeats(texts: list[bytes], start: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The stretches of texts whose strings of 100 bytes have a hash that occurs twice: (text, its number, start).

    Equal strings have equal hashes, so no repeated string is left out.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    up, down = power_tables(len(data))
    total = np.append(np.uint64(0), np.cumsum(LETTERS[data] * up[: len(data)], dtype=np.uint64))
    at = np.arange(len(data) - LENGTH + 1)
    number = np.searchsorted(ends, at, side="right")
    whole = at + LENGTH <= ends[number]
    at, number = at[whole], number[whole]
    string = (total[at + LENGTH] - total[at]) * down[at]
    order = np.argsort(string)
    same = string[order][1:] == string[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    at, number = at[twice], number[twice]
    new = np.append(True, (at[1:] != at[:-1] + 1) | (number[1:] != number[:-1]))[: len(at)]
    first, last = at[new], at[np.append(new[1:], True)[: len(at)]]
    begin = ends - [len(t) for t in texts]
    raw, number = data.tobytes(), number[new]
    return [raw[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())], number, start[number] + first - begin[number]


def _shard(regions: pa.Table) -> pa.Table:
    """Strings of a shard's regions that start earlier in another region."""
    texts, number, start = _likely_repeats(regions["region"].to_pylist(), regions["start"].to_numpy())
    doc = regions["doc_id"].to_numpy()[number]
    if not texts:
        return _runs(doc, start)
    lengths = np.array([len(t) for t in texts])
    text = np.ones(lengths.sum() + len(texts) + 1, np.int64)  # regions end with 1, the whole with 0
    text[-1] = 0
    begin = np.cumsum(np.append(0, lengths[:-1] + 1))
    letter = np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)), lengths)
    text[letter] = np.frombuffer(b"".join(texts), np.uint8) + 2
    letters = text.tolist()
    order = suffix_array(letters, 258)
    prefix = np.array(common_prefixes(letters, order))
    order = np.array(order)
    group = np.cumsum(prefix[order] < LENGTH)
    region = np.searchsorted(begin, order, side="right") - 1
    place = order - begin[region]
    whole = place + LENGTH <= lengths[region]
    group, region, place = group[whole], region[whole], place[whole]
    at_doc, at = doc[region], start[region] + place
    sort = np.lexsort((at, at_doc, group))
    later = np.append(False, group[sort][1:] == group[sort][:-1])[: len(sort)]
    return _runs(at_doc[sort][later], at[sort][later])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of 100 bytes of the regions, with its start."""
    for batch in batches:
        for doc, start, region in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "region"))):
            some = range(len(region) - LENGTH + 1)
            yield pa.record_batch({
                "string": pa.array([region[i : i + LENGTH] for i in some], pa.binary()),
                "doc_id": pa.array([doc] * len(some), pa.int64()), "start": pa.array([start + i for i in some], pa.int64()),
            })


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): stretches of UTF-8 bytes to remove; they may overlap.

    Of equal strings of 100 bytes, the one with the smallest doc_id, then the
    first start, stays. doc_id must be unique; rows without an id or text have no strings.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    shared = (
        docs.select("text").mapInArrow(_anchors, "anchor bigint, n bigint")
        .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor").checkpoint()
    )
    wanted = None
    if shared.count() <= BROADCAST_ANCHORS:
        wanted = docs.sparkSession.sparkContext.broadcast(np.sort(shared.toArrow()["anchor"].to_numpy()))
    if wanted is not None and not len(wanted.value):
        return docs.select("doc_id", F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("stop")).where("false")
    regions = docs.mapInArrow(lambda batches: _texts(batches, wanted), "anchor bigint, doc_id bigint, start bigint, region binary")
    if wanted is None:
        regions = regions.join(shared, "anchor", "left_semi")

    at = F.struct("doc_id", "start")
    key = F.xxhash64("region").alias("region_key")
    different = regions.groupBy("anchor", key).agg(F.min(at).alias("first"), F.first("region").alias("region")).checkpoint()
    again = (
        regions.select("anchor", key, "doc_id", "start", F.octet_length("region").alias("length"))
        .join(different.select("anchor", "region_key", "first"), ["anchor", "region_key"]).where(F.col("first") < at)
        .select("doc_id", "start", (F.col("start") + F.col("length")).alias("stop"))
    )
    uses = different.groupBy("anchor").agg(F.count("*").alias("regions"), F.sum(F.octet_length("region")).alias("bytes")).where("regions > 1")
    size = uses.where(F.col("regions") <= BUSY_REGIONS).agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    mixed = different.join(uses.select("anchor", "regions"), "anchor").select("anchor", "regions", "first.doc_id", "first.start", "region")
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, size // SHARD_BYTES))).alias("shard")
    spans = "doc_id bigint, start bigint, stop bigint"
    sorted_out = mixed.where(F.col("regions") <= BUSY_REGIONS).select(shard, "doc_id", "start", "region").groupBy("shard").applyInArrow(_shard, spans)

    strings = mixed.where(F.col("regions") > BUSY_REGIONS).select("doc_id", "start", "region").mapInArrow(_strings, "string binary, doc_id bigint, start bigint")
    strings = strings.select(F.xxhash64("string").alias("a"), F.xxhash64("string", F.lit(1)).alias("b"), "doc_id", "start")
    firsts = strings.groupBy("a", "b").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    busy = strings.join(firsts, ["a", "b"]).where(F.col("first") < at).select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))
    return again.unionByName(sorted_out).unionByName(busy)


def cut(docs: DataFrame) -> DataFrame:
    """docs with `removed`: the stretches of bytes to remove from each text, in order and apart, as [start, stop, ...]."""
    flat = F.flatten(F.collect_list(F.array("start", "stop")))
    spans = repeated_spans(docs).groupBy("doc_id").agg(flat.alias("removed"))
    joined = docs.drop("removed").join(spans, "doc_id", "left").select(*(c for c in docs.columns if c != "removed"), "removed")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("removed").to_pylist():
                out: list[int] = []
                for start, stop in sorted(zip((spans or [])[::2], (spans or [])[1::2])):
                    if out and start <= out[-1]:
                        out[-1] = max(out[-1], stop)
                    else:
                        out += [start, stop]
                merged.append(out)
            yield batch.set_column(batch.num_columns - 1, "removed", pa.array(merged, pa.list_(pa.int64())))

    schema = StructType([*joined.schema.fields[:-1], StructField("removed", ArrayType(LongType()))])
    return joined.mapInArrow(merge, schema)


def kept_bytes(text: str | None, removed: list[int]) -> bytes:
    """The bytes of a text outside the removed stretches."""
    data = (text or "").encode()
    edges = [0, *removed, len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """docs with repeated passages cut from the texts; a character of which only some bytes stay goes too."""
    marked = cut(docs.withColumnRenamed("removed", "own removed"))
    text = marked.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                t if not r else kept_bytes(t, r).decode(errors="ignore")
                for t, r in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist())
            ]
            yield batch.set_column(text, "text", pa.array(texts, pa.string())).drop_columns(["removed"])

    return marked.mapInArrow(run, StructType(marked.schema.fields[:-1])).withColumnRenamed("own removed", "removed")


def summarise(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row of docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()))
            kept = [kept_bytes(*row) for row in rows]
            size = [len((text or "").encode()) for text, _ in rows]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(size, pa.int64()),
                "n_removed": pa.array([n - len(k) for n, k in zip(size, kept)], pa.int64()),
                "n_spans": pa.array([len(removed) // 2 for _, removed in rows], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            })

    return cut(docs.select("doc_id", "text")).mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
