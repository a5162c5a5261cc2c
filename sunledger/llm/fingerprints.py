"""Document fingerprints: a randomised edit embedding, sampled.

All texts are read by the same random walk: at each step, a coin shared by all
texts and chosen by the step and the current character tells whether the walk
moves on to the next character. Two walks that an edit has put out of step soon
meet again, so texts a few edits apart agree at nearly all steps: their edit
distance has become a Hamming distance. A fingerprint keeps what the walk reads
at sampled steps, equally many between each power of two and the next, so it
covers a whole text of any length and two texts compare step by step.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SAMPLES = 64  # steps kept of each octave; the first 64 steps are all kept
# Bands of sampled steps that propose pairs: 28 bits tell unrelated texts apart in
# tables of many millions, and a pair at the threshold shares one of 24 bands with
# a probability of over 99 %. Prints that differ in length by up to LEVEL steps
# have their bands at the same places.
BANDS, BAND_SAMPLES, LEVEL = 24, 7, 16
CELL = 1024  # prints of a band that are compared in one place
NEAR = 0.8

_CLASSES, _PERIOD, _CHUNK, _OCTAVES = 64, 1 << 15, 4096, 40
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _sampled_steps() -> list[int]:
    random = np.random.default_rng(17)
    steps = list(range(SAMPLES))
    for octave in range(SAMPLES.bit_length() - 1, _OCTAVES):
        width = 1 << octave
        steps += (width + np.arange(SAMPLES) * (width // SAMPLES) + random.integers(0, width // SAMPLES, SAMPLES)).tolist()
    return steps


_STEPS = _sampled_steps()
_WEIGHTS = np.repeat([1.0, *(2.0**i for i in range(_OCTAVES - SAMPLES.bit_length() + 1))], SAMPLES)
_UP_TO = np.append(0.0, np.cumsum(_WEIGHTS))
_next_move: list[list[int]] = []
_places: dict[int, np.ndarray] = {}


def _moves() -> list[list[int]]:
    """For each class of characters and each step: the step after the next coin that moves the walk on."""
    if not _next_move:
        length = _PERIOD + 4 * _CHUNK
        coins = np.random.default_rng(23).integers(0, 2, (_CLASSES, _PERIOD), dtype=np.int8)
        coins = np.concatenate([coins, coins[:, : length - _PERIOD]], axis=1)
        coins[:, -1] = 1
        heads = np.where(coins == 1, np.arange(length), length)
        after = np.minimum.accumulate(heads[:, ::-1], axis=1)[:, ::-1] + 1
        numbers = list(range(length + 1))  # shared, so a table holds references only
        _next_move.extend([numbers[i] for i in row] for row in after.tolist())
    return _next_move


class Walk:
    """A walk over a text in parts; `at` has the character read at each sampled step so far."""

    def __init__(self, before: Walk | None = None):
        self.step = before.step if before else 0
        self.chars = before.chars if before else 0
        self.at = list(before.at) if before else []

    def read(self, classes: bytes) -> Walk:
        moves = _moves()
        for i in range(0, len(classes), _CHUNK):
            here = self.step % _PERIOD
            base = self.step - here
            left = [here := moves[c][here] for c in classes[i : i + _CHUNK]]  # the step at which each character is left
            sampled = _STEPS[len(self.at) : bisect_left(_STEPS, base + here)]
            self.at += [self.chars + n for n in map(bisect_right, repeat(left), [s - base for s in sampled])]
            self.chars += len(left)
            self.step = base + here
        return self


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _classes(codes: np.ndarray) -> bytes:
    return ((codes * np.uint32(2654435761)) >> np.uint32(26)).astype(np.uint8).tobytes()


def _sketch(walk: Walk, codes: np.ndarray) -> np.ndarray:
    """16 values for the character at each sampled step with the three that follow it."""
    at = np.array(walk.at, np.int64)
    codes = np.append(codes, np.zeros(3, np.uint32)).astype(np.uint64)
    gram = np.zeros(len(at), np.uint64)
    for i in range(4):
        gram = (gram + codes[at + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
    return (gram >> np.uint64(60)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of steps at which two walks read the same, from 0 (as unrelated texts) to 1."""
    n, longest = min(len(a), len(b)), max(len(a), len(b))
    if longest == 0:
        return 1.0
    same = float(_WEIGHTS[:n][a[:n] == b[:n]].sum() / _WEIGHTS[:longest].sum())
    return max(0.0, (same - 1 / 16) / (15 / 16))


def _hex(sketch: np.ndarray) -> str:
    return _HEX[sketch].tobytes().decode()


def _values(fingerprint: str) -> np.ndarray:
    digits = np.frombuffer(fingerprint.encode(), np.uint8)
    return np.where(digits > 96, digits - np.uint8(87), digits - np.uint8(48))


def fingerprint(text: str | None) -> str:
    """Hexadecimal fingerprint of a whole text; empty for NULL and empty texts."""
    codes = _codes(text or "")
    return _hex(_sketch(Walk().read(_classes(codes)), codes))


def add_fingerprints(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """docs with the fingerprint of each text; a column that has the name is replaced."""
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(column, pa.array([fingerprint(t) for t in batch.column("text").to_pylist()], pa.string()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(column, StringType())]))


def _bands(sketch: np.ndarray, threshold: float) -> np.ndarray:
    """Numbers of which a print shares at least one with nearly every print that it is like."""
    size, out = len(sketch), []
    padded = np.append(sketch, np.zeros(max(0, SAMPLES - size), np.uint8)).astype(np.int64)
    level = max(SAMPLES, size // LEVEL * LEVEL)
    least = (threshold * 15 / 16 + 1 / 16) * _UP_TO[size]
    # A shorter text that is still like this one has its bands at a lower level.
    while level >= SAMPLES and (not out or _UP_TO[min(level + LEVEL - 1, size)] >= least):
        if level not in _places:
            random, share = np.random.default_rng([29, level]), _WEIGHTS[:level] / _UP_TO[level]
            _places[level] = np.stack([random.choice(level, BAND_SAMPLES, replace=False, p=share) for _ in range(BANDS)])
        value = padded[_places[level]] @ (16 ** np.arange(BAND_SAMPLES))
        out.append((level * BANDS + np.arange(BANDS) << 4 * BAND_SAMPLES) + value)
        level -= LEVEL
    return np.concatenate(out)


def _first_like(cell: pa.Table, threshold: float) -> pa.Table:
    """Each print of a cell that is like an earlier one, with the earliest such."""
    cell = cell.sort_by("doc_id")
    prints = [_values(x) for x in cell["fingerprint"].to_pylist()]
    sizes = np.array([len(x) for x in prints])
    values = np.full((len(prints), sizes.max()), 255, np.uint8)
    for row, x in zip(values, prints):
        row[: len(x)] = x
    near, found = np.full(len(prints), -1), np.zeros(len(prints))
    left = np.arange(len(prints))
    for i, size in enumerate(sizes):
        left = left[(left > i) & (near[left] < 0)]
        if not len(left):
            break
        same = (values[left, :size] == values[i, :size]) @ _WEIGHTS[:size] / np.maximum(_UP_TO[np.maximum(sizes[left], size)], 1)
        alike = np.maximum(0, (same - 1 / 16) / (15 / 16))
        hit = alike >= threshold
        near[left[hit]], found[left[hit]] = i, alike[hit]
    later = np.flatnonzero(near >= 0)
    ids = cell["doc_id"]
    return pa.table({"doc_id": ids.take(pa.array(later)), "near_id": ids.take(pa.array(near[later])), "likeness": found[later]})


def near_duplicates(prints: DataFrame, threshold: float = NEAR) -> DataFrame:
    """(doc_id, near_id, likeness): each document of prints (doc_id, fingerprint) that is like an earlier one, with the earliest such.

    Equal fingerprints are brought together first. Of the others, all that share
    a band are compared, so unrelated texts in a band hide nothing; a large band
    is compared in cells. Rows with a NULL id or fingerprint match nothing.
    """
    prints = prints.select("doc_id", "fingerprint").where("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    kind = prints.schema["doc_id"].dataType.simpleString()
    keys = prints.select("doc_id", F.sha2("fingerprint", 256).alias("key"))
    named = keys.join(keys.groupBy("key").agg(F.min("doc_id").alias("first_id")), "key").groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
    firsts = prints.join(named.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_bands(_values(x), threshold) for x in batch.column("fingerprint").to_pylist()]
            if found:
                rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
                yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(rows)), "band": np.concatenate(found)})

    banded = firsts.mapInArrow(band, f"doc_id {kind}, band bigint")
    # Bands that hold the same documents are compared once.
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), *members).where("n > 1")
    shared = shared.groupBy("n", "members_0", "members_1").agg(F.min("band").alias("band"))
    cells = F.ceil(F.col("n") / CELL).cast("int")
    placed = banded.join(shared.select("band", cells.alias("cells")), "band").withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int"))
    paired = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other")).select(
        "band", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"), "doc_id"
    )
    compared = paired.join(firsts, "doc_id").groupBy("band", "low", "high").applyInArrow(
        lambda cell: _first_like(cell, threshold), f"doc_id {kind}, near_id {kind}, likeness double"
    )
    best = compared.groupBy(F.col("doc_id").alias("first_id")).agg(F.min(F.struct("near_id", "likeness")).alias("best"))
    near = F.coalesce("best", F.struct(F.col("first_id").alias("near_id"), F.lit(1.0).alias("likeness")))
    return named.join(best, "first_id", "left").select("doc_id", near.alias("near")).select("doc_id", "near.*").where("near_id < doc_id")


def in_order(docs: DataFrame, *columns: str) -> DataFrame:
    """doc_id and columns, dealt into blocks of consecutive ids; each block ends with a copy of the row after it.

    Within a partition rows lie by (block, copy, doc_id); copy is 1 for that last
    row, and the row after the last of all is the first. No block grows with the
    table, and only one row a block reaches the driver.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", *columns).where("doc_id IS NOT NULL")
    cuts = docs.select("doc_id").approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    docs = docs.withColumn("id_value", F.col("doc_id").cast("double"))
    docs = Bucketizer(splits=splits, inputCol="id_value", outputCol="id_block").transform(docs).drop("id_value")
    firsts = docs.groupBy("id_block").agg(F.min("doc_id").alias("doc_id")).orderBy("id_block").collect()
    before = [(r["doc_id"], firsts[i - 1]["id_block"]) for i, r in enumerate(firsts)]
    ends = F.broadcast(spark.createDataFrame(before, "doc_id bigint, block_before double"))
    rows = docs.join(ends, "doc_id", "left").withColumn(
        "place", F.explode(F.filter(
            F.array(F.struct(F.col("id_block").alias("block"), F.lit(0).alias("copy")), F.struct(F.col("block_before").alias("block"), F.lit(1).alias("copy"))),
            lambda x: x["block"].isNotNull(),
        ))
    )
    return (
        rows.select("place.block", "place.copy", "doc_id", *columns)
        .repartition("block")
        .sortWithinPartitions("block", "copy", "doc_id", *columns)
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints answer to a large edit: each document against a copy whose second half is replaced.

    The last floor(n/2) characters of a text give way to the first as many of
    the next document's. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document). NULL texts count as empty; rows without an id are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for block, copy, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("block", "copy", "doc_id", "text"))):
                now = _Read(doc_id, text or "")
                if held and held[0] == block:
                    out.append(held[1].compare(now))
                held = None if copy else (block, now)
            yield pa.RecordBatch.from_pylist(out, schema=_EDITS)

    return in_order(docs, "text").mapInArrow(run, _EDITS_SQL)


_EDITS_SQL = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)
_ARROW = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
_EDITS = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in _EDITS_SQL.split(", "))])


class _Read:
    """A text that the walk has read, with the walk's state in the middle."""

    def __init__(self, doc_id: int, text: str):
        self.doc_id, self.text, self.codes = doc_id, text, _codes(text)
        self.kept = len(text) - len(text) // 2
        classes = _classes(self.codes)
        self.middle = Walk().read(classes[: self.kept])
        self.sketch = _sketch(Walk(self.middle).read(classes[self.kept :]), self.codes)

    def compare(self, after: _Read) -> dict:
        half = len(self.text) - self.kept
        edited = self.text[: self.kept] + after.text[:half]
        codes = _codes(edited)
        sketch = _sketch(Walk(self.middle).read(_classes(codes[self.kept :])), codes)
        return {
            "doc_id": self.doc_id,
            "n_chars": len(self.text),
            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": _hex(self.sketch),
            "edited_fingerprint": _hex(sketch),
            "near_edited": likeness(self.sketch, sketch),
            "near_next": likeness(self.sketch, after.sketch),
        }
