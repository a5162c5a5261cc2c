"""Exact and approximate per-group quantiles that scale with skewed groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory. One plant can hold a tenth or more of all readings, so the
exact quantile here is found in three distributed passes instead:

1. An approximate quantile sketch (mergeable, computed map-side) brackets
   the target rank with two values ``lo`` and ``hi``; its rank error is at
   most ``n / accuracy`` and the bracket is four times wider. Groups with
   fewer than ``accuracy`` values use their whole range instead.
2. One aggregation counts the values below ``lo`` and collapses the values
   inside the bracket to (value, count) pairs, so neither the hot group nor
   ties pile up in one task.
3. A running count over those few pairs finds the values at the two ranks
   around the target position, which are interpolated. The result is
   checked against the counts: the target ranks must lie in the bracket.

Interpolation is linear between the values at ranks floor and ceil of
``q * (n - 1)`` (0-based), the usual continuous quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators.lookup import BROADCAST_ROW_LIMIT, lookup_table

_VALUE = "__value"


def _group_cols(group: Sequence[str]) -> list[Column]:
    return [F.col(g) for g in group]


def exact_quantile(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    q: float,
    *,
    out: str = "quantile",
    accuracy: int = 100_000,
    keep_empty: bool = False,
    max_groups: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per group of ``group``, the exact interpolated ``q`` quantile of ``value``.

    NULL values are skipped. Groups whose values are all NULL are absent, or
    with ``keep_empty`` kept with ``n = 0`` and a NULL quantile, which saves
    a separate pass to list the groups. Returns the group columns, ``n``
    (values counted) and ``out``. Should the sketch ever miss the bracket,
    the job fails instead of returning a wrong value.

    The per-group bracket table is materialized and broadcast back to the
    values while it has at most ``max_groups`` rows (one per plant for the
    fleet's quantiles), so values are never shuffled by group.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("quantile must be within [0, 1]")
    group = list(group)
    every_row = df.select(*_group_cols(group), F.col(value).cast("double").alias(_VALUE))
    values = every_row.where(F.col(_VALUE).isNotNull())
    margin = 4.0 / accuracy
    probes = [max(0.0, q - margin), min(1.0, q + margin)]
    # Below ``accuracy`` values the sketch's window is under a few ranks
    # wide, so small groups take their whole range as the bracket.
    small = F.col("n") < F.lit(accuracy)

    stats = (
        (every_row if keep_empty else values)
        .groupBy(*group)
        .agg(
            F.count(_VALUE).alias("n"),
            F.percentile_approx(_VALUE, probes, accuracy).alias("__probe"),
            F.min(_VALUE).alias("__min"),
            F.max(_VALUE).alias("__max"),
        )
        .select(
            *group,
            "n",
            F.when(small, F.col("__min")).otherwise(F.col("__probe")[0]).alias("__lo"),
            F.when(small, F.col("__max")).otherwise(F.col("__probe")[1]).alias("__hi"),
            (F.lit(q) * (F.col("n") - 1)).alias("__pos"),
        )
        .withColumn("__k_lo", F.floor("__pos"))
        .withColumn("__k_hi", F.ceil("__pos"))
    )
    stats = lookup_table(stats, max_groups)

    # One pass: values below the bracket collapse to one count per group,
    # values inside it to one count per distinct value, values above drop.
    side = F.when(F.col(_VALUE) < F.col("__lo"), F.lit(-1)).when(F.col(_VALUE) > F.col("__hi"), F.lit(1)).otherwise(F.lit(0))
    binned = (
        values.join(stats.select(*group, "__lo", "__hi"), group)
        .withColumn("__side", side)
        .where(F.col("__side") <= 0)
        .groupBy(*group, "__side", F.when(F.col("__side") == 0, F.col(_VALUE)).alias(_VALUE))
        .agg(F.count(F.lit(1)).alias("__count"))
    )
    running = (
        Window.partitionBy(*group)
        .orderBy("__side", _VALUE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = binned.withColumn("__upto", F.sum("__count").over(running))
    in_bracket = F.col("__side") == 0
    picked = ranked.join(stats.select(*group, "n", "__pos", "__k_lo", "__k_hi"), group).groupBy(
        *group, "n", "__pos", "__k_lo", "__k_hi"
    ).agg(
        F.coalesce(F.sum(F.when(~in_bracket, F.col("__count"))), F.lit(0)).alias("__below"),
        F.max("__upto").alias("__upto"),
        F.min(F.when(in_bracket & (F.col("__upto") >= F.col("__k_lo") + 1), F.col(_VALUE))).alias("__v_lo"),
        F.min(F.when(in_bracket & (F.col("__upto") >= F.col("__k_hi") + 1), F.col(_VALUE))).alias("__v_hi"),
    )
    bracket_holds = (F.col("__below") <= F.col("__k_lo")) & (F.col("__upto") >= F.col("__k_hi") + 1)
    interpolated = F.col("__v_lo") + (F.col("__pos") - F.col("__k_lo")) * (F.col("__v_hi") - F.col("__v_lo"))
    result = picked.select(
        *group,
        "n",
        F.when(bracket_holds, interpolated)
        .otherwise(F.raise_error(F.lit("quantile bracket missed the target rank; raise the accuracy")))
        .cast("double")
        .alias(out),
    )
    if not keep_empty:
        return result
    empty = stats.where(F.col("n") == 0).select(*group, "n", F.lit(None).cast("double").alias(out))
    return result.unionByName(empty)


def approx_quantile(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    q: float,
    *,
    out: str = "quantile",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, a value of the group whose rank is within n / accuracy of q * n.

    One map-side-combined pass; for very large groups where the exact
    quantile's extra passes are not worth it.
    """
    group = list(group)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group)
        .agg(
            F.count(value).alias("n"),
            F.percentile_approx(F.col(value).cast("double"), q, accuracy).alias(out),
        )
    )
