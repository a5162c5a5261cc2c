"""Line dedup: an exact set-similarity join of lines that removes later matches.

A line is the set of its words. Two lines match at a Jaccard similarity of 0.8
or more. With the words of every line in one order, rarest first, two matching
lines share a word among the first few of each (prefix filter); lengths, the
places of that word and a 128-bit map rule out nearly all other pairs: each word
flips one bit of its line's map, so two maps differ in at most as many bits as
the lines in words. Half as many bits would tell nothing about lines of over a
hundred words. The lines left are compared word by word, first with the earliest line
that has a prefix word of theirs: this settles groups of similar lines without
spelling out their pairs. Only the rest meet all their candidates.

Tasks split and hash the words with NumPy, half a megabyte of text at a time;
SQL functions need several times as long for it. All joins and counts are Spark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.words import mix, text_blocks, words
from sunledger.session import shared_dir

SIMILARITY = 0.8
# Words are ranked by how often words of their class occur.
RARITY_CLASSES = 1 << 16
# Keys of lines to compare, and changed documents, are broadcast up to these numbers, and joined by a shuffle beyond.
BROADCAST_KEYS = 2_000_000
BROADCAST_DOCUMENTS = 500_000
# Earlier lines to compare with are sent to every task up to this many words (8 bytes each).
BROADCAST_WORDS = 4_000_000
# Texts handled at once. Each byte needs some 50 bytes of arrays.
BLOCK_BYTES = 1 << 19

_NEWLINE = 10
# A word in a line is a number: the rank of its class, then this many bits of its hash.
_HASH_BITS = 32
_WORD_BITS = np.uint64(48)
# The two halves of a line's word map.
_MAPS = ("map_0", "map_1")


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, first line number, offsets, bytes) of runs of texts; a long text is divided between its lines."""
    for row, offsets, data in text_blocks(column, BLOCK_BYTES):
        if len(data) <= BLOCK_BYTES:
            yield row, 0, offsets, data
            continue
        ends = np.append(np.flatnonzero(data[:-1] == _NEWLINE) + 1, len(data))
        line = 0
        while line < len(ends):
            start = ends[line - 1] if line else 0
            after = max(line + 1, int(np.searchsorted(ends, start + BLOCK_BYTES, side="right")))
            yield row, line, np.array([0, ends[after - 1] - start]), data[start : ends[after - 1]]
            line = after


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(class, n): how many words of each class a task has read."""
    n = np.zeros(RARITY_CLASSES, np.int64)
    for batch in batches:
        for _, _, offsets, data in _blocks(batch.column("text")):
            n += np.bincount(_class(words(offsets, data).hash), minlength=RARITY_CLASSES)
    some = np.flatnonzero(n)
    yield pa.record_batch({"class": some.astype(np.int32), "n": n[some]})


def _class(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(RARITY_CLASSES - 1)).astype(np.int64)


def _ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each class of words, rarest first."""
    counted = docs.select("text").mapInArrow(_count_classes, "class int, n bigint").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(RARITY_CLASSES, np.int64)
    n[counted["class"].to_numpy()] = counted["n"].to_numpy()
    ranks = np.empty(RARITY_CLASSES, np.uint64)
    ranks[np.argsort(n, kind="stable")] = np.arange(RARITY_CLASSES, dtype=np.uint64)
    return ranks


def _word_sets(offsets: np.ndarray, data: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text row, line number, first word, words) of the lines with a word; the distinct words of a line lie in order of rarity."""
    found = words(offsets, data)
    ends = np.flatnonzero(data == _NEWLINE)
    starts = np.sort(np.concatenate([offsets[:-1], ends + 1]))
    size = np.diff(np.append(np.searchsorted(found.start, starts), len(found.start)))
    starts, size = starts[size > 0], size[size > 0]
    row = np.searchsorted(offsets, starts, side="right") - 1
    number = np.searchsorted(ends, starts) - np.searchsorted(ends, offsets[row])
    word = (ranks[_class(found.hash)] << np.uint64(_HASH_BITS)) | (found.hash >> np.uint64(64 - _HASH_BITS))
    # With the line in the upper bits, sorting all words sorts those of each line.
    word |= np.repeat(np.arange(len(size), dtype=np.uint64) << _WORD_BITS, size)
    edges = np.append(0, np.cumsum(size))
    for line in range(0, len(size), 1 << 16):
        word[edges[line] : edges[min(line + (1 << 16), len(size))]].sort()
    new = np.append(True, word[1:] != word[:-1])[: len(word)]
    first = np.append(0, np.cumsum(new))[edges]
    return row, number, first, word[new] & ((np.uint64(1) << _WORD_BITS) - np.uint64(1))


def _lists(first: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _keys(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A number for each line that only lines of the same words have."""
    return mix(np.add.reduceat(mix(word), first[:-1])).view(np.int64) if len(word) else np.zeros(0, np.int64)


def _word_maps(first: np.ndarray, word: np.ndarray) -> dict[str, np.ndarray]:
    """The halves of each line's word map."""
    if not len(word):
        return {name: np.zeros(0, np.int64) for name in _MAPS}
    bits, half = np.uint64(1) << (word & np.uint64(63)), (word >> np.uint64(6)) & np.uint64(1)
    return {name: np.bitwise_xor.reduceat(bits * (half == i), first[:-1]).view(np.int64) for i, name in enumerate(_MAPS)}


def _prefixes(batches: Iterator[pa.RecordBatch], ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each line with a word: its key, its number n of words, its word map and its prefix.

    31 bits of a word do in a prefix: words that share them only add pairs to compare.
    """
    for batch in batches:
        for row0, line0, offsets, data in _blocks(batch.column("text")):
            row, number, first, word = _word_sets(offsets, data, ranks)
            n = np.diff(first)
            length = n - np.ceil(n * SIMILARITY - 1e-9).astype(np.int64) + 1
            in_prefix = np.arange(len(word)) - np.repeat(first[:-1], n) < np.repeat(length, n)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row + row0)), "line_no": (number + line0).astype(np.int32),
                "line_key": _keys(first, word), "n": n.astype(np.int32),
                **_word_maps(first, word),
                "prefix": _lists(np.append(0, np.cumsum(length)), (word[in_prefix] & np.uint64(0x7FFFFFFF)).astype(np.int32)),
            })


def _whole_lines(batches: Iterator[pa.RecordBatch], ranks: np.ndarray, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(line_key, words) of the lines with the wanted keys, if given, else of all; once for each block of text."""
    for batch in batches:
        for _, _, offsets, data in _blocks(batch.column("text")):
            _, _, first, word = _word_sets(offsets, data, ranks)
            key, at = np.unique(_keys(first, word), return_index=True)
            if wanted is not None:
                known = np.isin(key, wanted, assume_unique=True)
                key, at = key[known], at[known]
            sizes = np.diff(first)[at]
            ends = np.append(0, np.cumsum(sizes))
            taken = np.arange(ends[-1]) + np.repeat(first[at] - ends[:-1], sizes)
            yield pa.record_batch({"line_key": key, "words": _lists(ends, word[taken].view(np.int64))})


def _least_common() -> Column:
    """How many words lines a and b must share to match."""
    return (F.col("a.n") + F.col("b.n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9


def _alike() -> Column:
    """Length and word-map filters for lines a and b."""
    size_a, size_b = F.col("a.n"), F.col("b.n")
    differ = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in _MAPS)
    return (F.least(size_a, size_b) >= SIMILARITY * F.greatest(size_a, size_b) - 1e-9) & (differ <= size_a + size_b - 2 * _least_common())


def _may_match() -> Column:
    """All filters for lines a and b whose first common word is at `place` (from 1)."""
    return _alike() & (1 + F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= _least_common())


def _by_word(prefixes: DataFrame) -> DataFrame:
    """A row for each prefix word, with its place from 1. Small numbers come first: side by side they compress best."""
    others = [c for c in prefixes.columns if c not in ("n", "prefix")]
    return prefixes.select("n", *others, F.posexplode("prefix").alias("place", "word")).select((F.col("place") + 1).alias("place"), "n", *others, "word")


def _verified(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """Keys `later` of distinct pairs (later, earlier) whose lines match, by all their words.

    The words of the later lines move at most once, to their earlier lines.
    """
    pairs = pairs.checkpoint()
    held = F.broadcast if pairs.count() <= BROADCAST_KEYS else lambda keys: keys
    line = lambda name: whole.select(F.col("line_key").alias(name), F.col("words").alias(f"{name}_words"))
    earlier = line("earlier").join(held(pairs.select("earlier").distinct()), "earlier", "left_semi")
    earlier = earlier.groupBy("earlier").agg(F.first("earlier_words").alias("earlier_words")).checkpoint()
    size = earlier.agg(F.coalesce(F.sum(F.size("earlier_words")), F.lit(0))).first()[0]
    sides = line("later").join(held(pairs), "later").join(F.broadcast(earlier) if size <= BROADCAST_WORDS else earlier, "earlier")
    common = F.size(F.array_intersect("later_words", "earlier_words"))
    total = F.size("later_words") + F.size("earlier_words") - common
    return sides.where(common >= SIMILARITY * total - 1e-9).select(F.col("later").alias("line_key")).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line that matches an earlier one.

    Earlier means a smaller doc_id, or the same and a smaller line number, and
    counts whether or not that line is itself removed. Lines without a word
    match nothing; rows without an id or text have no lines here.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    ranks = _ranks(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, line_no int, line_key bigint, n int, map_0 bigint, map_1 bigint, prefix array<int>"
    lines = docs.mapInArrow(lambda batches: _prefixes(batches, ranks), schema)
    at = F.struct("doc_id", "line_no")
    # Equal lines are one set from here on.
    sets = lines.groupBy("line_key").agg(
        F.min(at).alias("first"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n", *_MAPS, "prefix"))
    ).checkpoint()

    indexed = _by_word(sets.select("line_key", "n", *_MAPS, "prefix"))
    a, b = indexed.alias("a"), indexed.alias("b")
    shared = (F.col("a.word") == F.col("b.word")) & (F.col("a.line_key") != F.col("b.line_key"))
    likely = a.join(b, shared & _may_match(), "left_semi").select("line_key").distinct().checkpoint()

    few = likely.count() <= BROADCAST_KEYS
    wanted = likely.toArrow()["line_key"].to_numpy() if few else None
    whole = docs.select("text").mapInArrow(lambda batches: _whole_lines(batches, ranks, wanted), "line_key bigint, words array<bigint>")
    whole = (whole if few else whole.join(likely, "line_key", "left_semi")).checkpoint()
    narrow = sets.drop("copies").join(F.broadcast(likely) if few else likely, "line_key", "left_semi")
    indexed = _by_word(narrow).repartition("word")  # one exchange for both sides of the next join
    pair = (F.col("a.line_key").alias("later"), F.col("b.line_key").alias("earlier"))
    leaders = indexed.groupBy("word").agg(F.min(F.struct("first", "line_key", "n", *_MAPS, "place")).alias("b"))
    earlier = F.col("b.first") < F.col("a.first")
    led = indexed.alias("a").join(leaders.select("word", "b.*").alias("b"), "word").where(earlier & _may_match())
    led = _verified(led.select(*pair).distinct(), whole).checkpoint()
    # Common words that are not in both prefixes follow the prefix that ends first.
    beyond = F.ceil(F.greatest("a.n", "b.n") * SIMILARITY - 1e-9) - 1
    rest = _by_word(narrow.join(led, "line_key", "left_anti")).alias("a").join(indexed.alias("b"), (F.col("a.word") == F.col("b.word")) & earlier & _alike())
    rest = rest.groupBy(*pair, (_least_common() - beyond).alias("least")).count().where("count >= least").select("later", "earlier")
    matched = led.union(_verified(rest, whole)).withColumn("matched", F.lit(True))
    verdicts = sets.select("line_key", "first", "copies").join(matched, "line_key", "left").where("matched OR copies > 1").checkpoint()
    verdicts = F.broadcast(verdicts) if verdicts.count() <= BROADCAST_KEYS else verdicts
    return lines.select("doc_id", "line_no", "line_key").join(verdicts, "line_key").where(F.col("matched") | (F.col("first") < at)).select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with the lines of repeated_lines cut from their texts.

    Every row stays, with an empty text if all its lines go. A NULL text stays
    NULL; of rows with the same id, all lose the lines found under it.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone_lines")).checkpoint()
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_DOCUMENTS else gone
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone_lines", i)), "\n")
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(kept)
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))  # so that no other column of docs can clash
    cut = rows.join(gone, "doc_id", "left").select("row", text.alias("text"))
    return cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
