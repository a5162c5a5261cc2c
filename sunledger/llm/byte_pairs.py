"""Byte-level BPE as queries: DuckDB merges and decodes the tokens of each partition.

A piece of text is a few rows (word, position, token). A recursive query joins
neighbouring tokens with the merge table and contracts the leftmost pair of the
lowest rank in every word, until no pair is left; an ordered aggregation turns
ids back into bytes. Each distinct piece is encoded once and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from sunledger.llm.encoding import PATTERN, read_ranks

_WORDS_AT_ONCE = 50_000
_IDS_AT_ONCE = 200_000
_WORDS_KEPT = 150_000

# `steady` marks merges after which no pair of a lower rank can appear next to
# the new token. Their order among themselves does not matter, so a word's equal
# pairs are contracted together and long repetitive words need few steps. Only
# pairs of a token with itself can overlap. Of their runs, every other one is
# contracted: `since` counts the rows after the last one that starts no such pair.
_MERGE = """
WITH RECURSIVE tokens(word, place, token, done) AS (
  SELECT word, place, token, false FROM letters
  UNION ALL
  (
    WITH pairs AS MATERIALIZED (
      SELECT t.*, m.id, m.steady
      FROM (
        SELECT word, place, token, lag(place) OVER line AS place_before,
          CASE WHEN lead(word) OVER line = word THEN (token::BIGINT << 32) + lead(token) OVER line END AS pair,
          CASE WHEN lag(word) OVER line = word THEN ((lag(token) OVER line)::BIGINT << 32) + token END AS pair_before
        FROM tokens WHERE NOT done WINDOW line AS (ORDER BY place)
      ) t LEFT JOIN merges m USING (pair)
    ),
    lowest AS MATERIALIZED (
      SELECT word, min(id) AS best, arg_min(pair, id) AS best_pair, arg_min(steady, id) AS together,
        min((id::BIGINT << 32) + place) & 4294967295 AS leftmost, best_pair >> 32 = best_pair & 4294967295 AS twin
      FROM pairs GROUP BY word
    ),
    runs AS (
      SELECT *, nth - coalesce(max(CASE WHEN pair = best_pair THEN NULL ELSE nth END)
        OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS since
      FROM (SELECT *, row_number() OVER (ORDER BY place) AS nth FROM pairs JOIN (FROM lowest WHERE together AND twin) USING (word))
    )
    SELECT word, place, CASE WHEN pair = best_pair AND (together OR place = leftmost) THEN best ELSE token END, best IS NULL
    FROM pairs JOIN lowest USING (word)
    WHERE best IS NULL OR CASE WHEN NOT together THEN place_before IS DISTINCT FROM leftmost
      ELSE NOT twin AND pair_before IS DISTINCT FROM best_pair END
    UNION ALL
    SELECT word, place, CASE WHEN pair = best_pair THEN best ELSE token END, false FROM runs WHERE since % 2 = 1
  )
)
SELECT word, token FROM tokens WHERE done ORDER BY place
"""

_DECODE = """
SELECT text, string_agg(hex, '' ORDER BY place) AS hex
FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


@cache
def _splitters() -> tuple[np.ndarray, regex.Pattern, regex.Pattern]:
    """(code points that the two patterns class differently, the fast pattern, the exact one).

    Which characters are letters, numbers or white space depends on the Unicode
    version. The vocabulary's own library is asked for its classes, so that
    texts are split as it splits them; only texts with a character that both
    see differently need the pattern with these classes spelled out.
    """
    import tiktoken

    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    bytes_only = {bytes([b]): b for b in range(256)}
    differ, exact = np.zeros(0x110000, bool), PATTERN
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        classes = tiktoken.Encoding(name, pat_str=f"{name}+", mergeable_ranks=bytes_only, special_tokens={})
        own = np.zeros(0x110000, bool)
        own[np.frombuffer(bytes(classes.encode_ordinary(points)).decode().encode("utf-32-le"), "<u4")] = True
        here = np.zeros(0x110000, bool)
        here[np.frombuffer("".join(regex.findall(name, points)).encode("utf-32-le"), "<u4")] = True
        differ |= own != here
        edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        ranges = "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.tolist())
        if name == r"\s":
            exact = exact.replace(r"\S", f"[^{ranges}]").replace(r"[^\s", f"[^{ranges}").replace(r"\s", f"[{ranges}]")
        else:
            exact = exact.replace(rf"\s{name}", rf"\s{ranges}").replace(rf"{name}]", f"{ranges}]").replace(name, f"[{ranges}]")
    return differ, regex.compile(PATTERN), regex.compile(exact)


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded each for itself."""
    differ, fast, exact = _splitters()
    plain = text.isascii() or not differ[np.frombuffer(text.encode("utf-32-le"), "<u4")].any()
    return (fast if plain else exact).findall(text)


class Codec:
    """Encoder and decoder of one process."""

    def __init__(self, path: str):
        import duckdb

        ranks = read_ranks(path)
        splits = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        first, second, merged = (np.array(x, np.int32) for x in (zip(*splits) if splits else ((), (), ())))
        lowest = np.full(len(ranks) + 256, np.iinfo(np.int32).max)  # the lowest rank that a token can merge into
        np.minimum.at(lowest, first, merged)
        np.minimum.at(lowest, second, merged)
        self.merges = pa.table({"pair": (first.astype(np.int64) << 32) + second, "id": merged, "steady": lowest[merged] > merged})
        self.vocabulary = pa.table({"token": np.array(list(ranks.values()), np.int32), "hex": [t.hex() for t in ranks]})
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Pieces in use; those not used since the last _WORDS_KEPT others are forgotten.
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        self._sql = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        self._sql.execute("SET preserve_insertion_order = false")
        for name in ("merges", "vocabulary"):
            self._sql.register("given", getattr(self, name))
            self._sql.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self._sql.unregister("given")

    def _learn(self, pieces: list[str]) -> None:
        for i in range(0, len(pieces), _WORDS_AT_ONCE):
            some = pieces[i : i + _WORDS_AT_ONCE]
            data = [p.encode() for p in some]
            lengths = np.array([len(d) for d in data])
            ends = np.cumsum(lengths)
            letters = {
                "word": np.repeat(np.arange(len(some)), lengths),
                "place": np.arange(ends[-1]),
                "token": self._byte_ids[np.frombuffer(b"".join(data), np.uint8)],
            }
            self._sql.register("letters", pa.table(letters))
            found = self._sql.execute(_MERGE).fetchnumpy()
            self._sql.unregister("letters")
            flat, at = found["token"].astype("<i4").tobytes(), [0, *np.cumsum(np.bincount(found["word"])).tolist()]
            self._known.update((p, flat[4 * a : 4 * b]) for p, a, b in zip(some, at, at[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; pieces not known yet are encoded together."""
        if len(self._known) > _WORDS_KEPT:
            self._earlier, self._known = self._known, {}
        pieces = [split(text) for text in texts]
        new = set().union(*pieces).difference(self._known)
        again = new.intersection(self._earlier)
        self._known.update((p, self._earlier[p]) for p in again)
        self._learn(list(new - again))
        return [b"".join(map(self._known.__getitem__, some)) for some in pieces]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The bytes of consecutive runs of ids with the given lengths."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        self._sql.register("ids", pa.table({"text": text, "place": np.arange(len(ids)), "token": ids}))
        found = self._sql.execute(_DECODE).fetchall()
        self._sql.unregister("ids")
        out = [b""] * len(lengths)
        for at, digits in found:
            out[at] = bytes.fromhex(digits)
        return out


@cache
def _codec(ranks: str) -> Codec:
    """The codec that all tasks of a process share, with the pieces it has learnt."""
    return Codec(ranks)


def encode(docs: DataFrame, ranks: str, column: str = "ids") -> DataFrame:
    """docs with the token ids of each whole text; NULL and empty texts have none.

    ranks: path of the vocabulary's rank file, the same on every executor. A
    column of docs that already has the name is replaced.
    """
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = []
            for i in range(0, len(texts), 1000):
                ids += codec.encode(texts[i : i + 1000])
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            yield batch.append_column(column, pa.ListArray.from_arrays(pa.array(offsets), values))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(column, ArrayType(IntegerType()))]))


def decode(docs: DataFrame, ranks: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """docs with the bytes that each row's ids stand for; NULL ids give no bytes."""
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            lists = batch.column(ids)
            lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
            out: list[bytes] = []
            while len(out) < len(lengths):
                first = len(out)
                start = int(ends[first] - lengths[first])
                last = max(first + 1, int(np.searchsorted(ends, start + _IDS_AT_ONCE, side="right")))
                out += codec.decode(values[start : int(ends[last - 1])], lengths[first:last])
            yield batch.append_column(column, pa.array(out, pa.binary()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(column, BinaryType())]))
