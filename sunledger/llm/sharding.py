"""Sharding by histogram sort: shards of near-equal bytes, with one exchange of the rows.

Rows are ordered by a key that keeps equal texts together. Each round counts
the exact bytes between candidate boundaries across all partitions and refines
the candidates, until every boundary meets its target within the tolerance.
Only these counts reach the driver: a fixed number per boundary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.session import shared_dir

SHARDS = 16
TOLERANCE = 0.01
PROBES = 64
CELL_ROWS = 10_000

# The low bits of a key come from doc_id, so that a group of copies too large
# for one shard can be divided; all higher bits come from the text.
_ID_BITS = 23
_KEY_BITS = 62


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes and one), text_crc32 and shard_key of each row; NULL text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.shiftright(F.xxhash64(text).bitwiseAND(2**_KEY_BITS - 1), _ID_BITS) * 2**_ID_BITS
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        (key + F.xxhash64("doc_id").bitwiseAND(2**_ID_BITS - 1)).alias("shard_key"),
    )


def find_splitters(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, probes: int = PROBES) -> list[int]:
    """Ascending keys at which shards 1 to shards - 1 begin.

    tolerance: how far from its target a boundary may lie, as a share of a
    shard. Boundaries between two texts are preferred; one falls inside a group
    of equal texts only where the group is larger than that.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slack = tolerance * total / shards
    targets = [total * i / shards for i in range(1, shards)]
    found: dict[int, int] = {}
    # (first key, key after the last, bytes below the first) that a boundary lies in
    spans = {i: (0, 2**_KEY_BITS, 0) for i in range(shards - 1)}
    while spans:
        ranges = sorted({(lo, hi) for lo, hi, _ in spans.values()})
        steps = []
        for lo, hi in ranges:
            step = -(-(hi - lo) // probes)
            steps.append(-(-step // 2**_ID_BITS) * 2**_ID_BITS if hi - lo > 2**_ID_BITS else step)
        cell = F.lit(None).cast("long")
        for i, ((lo, hi), step) in enumerate(zip(ranges, steps)):
            probe = F.expr(f"{i * probes}L + (shard_key - {lo}L) div {step}L")
            cell = F.when(F.col("shard_key").between(lo, hi - 1), probe).otherwise(cell)
        counted = (
            rows.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size"), F.min("shard_key").alias("lo"), F.max("shard_key").alias("hi"))
            .where("cell IS NOT NULL").collect()
        )
        cells: dict[int, list] = {}
        for row in sorted(counted, key=lambda r: r["cell"]):
            cells.setdefault(row["cell"] // probes, []).append(row)
        left = {}
        for i, (lo, hi, below) in spans.items():
            for row in cells.get(ranges.index((lo, hi)), []):
                if below + row["size"] >= targets[i]:
                    break
                below += row["size"]
            else:
                found[i] = hi
                continue
            before, after = targets[i] - below, below + row["size"] - targets[i]
            if min(before, after) <= slack or row["lo"] == row["hi"]:
                found[i] = row["lo"] if before <= after else row["hi"] + 1
            else:
                several = row["hi"] >> _ID_BITS > row["lo"] >> _ID_BITS
                left[i] = (row["lo"] >> _ID_BITS << _ID_BITS if several else row["lo"], row["hi"] + 1, below)
        spans = left
    return [found[i] for i in range(shards - 1)]


def place(rows: DataFrame, splitters: list[int], cell_rows: int = CELL_ROWS) -> DataFrame:
    """rows with shard and slot, its place in the shard, gapless from 0.

    Rows move once, to cells of about `cell_rows` rows of one shard; a cell's
    first slot follows from the counts of the cells before it.
    """
    shard = reduce(lambda n, key: n + (F.col("shard_key") >= key).cast("int"), splitters, F.lit(0))
    cells = max(1, -(-rows.count() // (cell_rows * (len(splitters) + 1))))
    rows = rows.withColumn("shard", shard).withColumn("shard_cell", F.pmod(F.xxhash64("doc_id", "shard_key"), F.lit(cells)))
    earlier = Window.partitionBy("shard").orderBy("shard_cell").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "shard_cell").agg(F.count("*").alias("n")).select(
        "shard", "shard_cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot")
    )
    within = F.row_number().over(Window.partitionBy("shard", "shard_cell").orderBy("shard_key", "doc_id"))
    numbered = rows.withColumn("slot", within.cast("long") - 1)
    return numbered.join(first, ["shard", "shard_cell"]).withColumn("slot", F.col("slot") + F.col("first_slot")).drop("first_slot", "shard_cell")


def assign_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of docs.

    Equal texts share a shard unless their group alone is too large for the
    balance. Repeated rows and NULL ids get places of their own; an empty table
    gives none.
    """
    shared_dir(docs.sparkSession)
    rows = measure(docs).checkpoint()  # every round reads these few bytes a row instead of the texts
    return place(rows, find_splitters(rows, shards, tolerance)).drop("shard_key")
