"""Data-quality checks over the loaded tables, and the schema's integrity rules.

The checks only report. A check whose groups have no match returns no row
for them rather than a zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import STATUS_DOWN, STATUSES, ratio, reading_status, round_half_up


def _slots(first: Column, last: Column, cfg: FleetConfig) -> Column:
    """Readings expected from the first to the last time."""
    return F.timestamp_diff("SECOND", first, last) / F.lit(float(cfg.interval_seconds)) + F.lit(1.0)


def _pct_complete(actual: Column, slots: Column) -> Column:
    return round_half_up(F.lit(100.0) * actual / slots, 1)


def completeness(generation: DataFrame, inverters: DataFrame, k: int = 5, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The ``k`` inverters with the lowest share of the expected readings.

    The expected number of slots spans the whole table, from its earliest
    to its latest reading, and is the same for every inverter.
    """
    span = generation.agg(_slots(F.min("reading_time"), F.max("reading_time"), cfg).alias("slots"))
    counts = (
        generation.join(inverters.select("inverter_id", "plant_id"), "inverter_id")
        .groupBy("plant_id", "inverter_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    # The span is a single row, so broadcasting it is always safe.
    return (
        counts.crossJoin(F.broadcast(span))
        .select(
            "plant_id",
            "inverter_id",
            "actual",
            F.round(F.col("slots")).cast("bigint").alias("expected"),
            _pct_complete(F.col("actual"), F.col("slots")).alias("pct_complete"),
        )
        .orderBy(F.col("pct_complete").asc_nulls_first(), "inverter_id")
        .limit(k)
    )


def ac_dc_ratio(generation: DataFrame, inverters: DataFrame) -> DataFrame:
    """Per plant, the mean AC/DC ratio of repaired readings with positive DC."""
    return (
        generation.where((F.col("dc_power") > 0) & F.col("ac_power").isNotNull())
        .join(inverters.select("inverter_id", "plant_id"), "inverter_id")
        .groupBy("plant_id")
        .agg(round_half_up(F.avg(ratio(F.col("ac_power"), F.col("dc_power"))), 3).alias("avg_ac_dc_ratio"))
    )


def daytime_outages(readings_df: DataFrame, k: int = 5, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The ``k`` inverters with the most zero-output readings in sun."""
    return (
        readings_df.where((F.col("irradiation") > F.lit(cfg.sun_up)) & (F.col("ac_power") == 0))
        .groupBy("plant_id", "inverter_id")
        .agg(F.count(F.lit(1)).alias("zero_readings"))
        .withColumn("hours_down", round_half_up(F.col("zero_readings") / F.lit(cfg.readings_per_hour), 1))
        .orderBy(F.col("zero_readings").desc(), "inverter_id")
        .limit(k)
    )


def night_power(readings_df: DataFrame) -> DataFrame:
    """Per plant, readings with output while the sensor saw exactly no sun."""
    return (
        readings_df.where((F.col("irradiation") == 0) & (F.col("ac_power") > 0))
        .groupBy("plant_id")
        .agg(F.count(F.lit(1)).alias("night_power_readings"))
    )


def missing_weather(generation_by_plant: DataFrame, weather: DataFrame) -> DataFrame:
    """Per plant, power readings without a weather row for that plant and time."""
    return (
        generation_by_plant.join(weather.select("plant_id", "reading_time"), ["plant_id", "reading_time"], "left_anti")
        .groupBy("plant_id")
        .agg(F.count(F.lit(1)).alias("readings_without_weather"))
    )


def status_counts(readings_df: DataFrame) -> DataFrame:
    """Histogram of reading status per plant, night rows included."""
    return readings_df.groupBy("plant_id", "status").agg(F.count(F.lit(1)).alias("readings"))


def inverter_checks(generation_by_plant: DataFrame, weather: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Everything the six checks count, per plant and inverter, from one pass over the readings.

    Weather is joined from the left, so that readings without it are counted
    beside the labelled ones instead of being searched for once more.
    """
    joined = generation_by_plant.join(
        weather.select("plant_id", "reading_time", "irradiation", F.lit(True).alias("seen")), ["plant_id", "reading_time"], "left"
    )
    status = F.when(F.col("seen"), reading_status(F.col("irradiation"), F.col("ac_power"), cfg))
    positive_dc = (F.col("dc_power") > 0) & F.col("ac_power").isNotNull()
    return joined.groupBy("plant_id", "inverter_id").agg(
        F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"),
        F.count("*").alias("actual"),
        F.sum(F.when(positive_dc, ratio(F.col("ac_power"), F.col("dc_power")))).alias("ratio_sum"),
        F.count_if(positive_dc).alias("n_ratios"),
        F.count_if((F.col("irradiation") > cfg.sun_up) & (F.col("ac_power") == 0)).alias("zero_readings"),
        F.count_if((F.col("irradiation") == 0) & (F.col("ac_power") > 0)).alias("night_power_readings"),
        F.count_if(F.col("seen").isNull()).alias("readings_without_weather"),
        *(F.count_if(status == name).alias(name) for name in STATUSES),
    )


def quality_report(checks: DataFrame, k: int = 5, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The six checks as one long result, each with the values of the check of its name, from inverter_checks."""

    def tagged(found: DataFrame, check: str, value: str) -> DataFrame:
        """The result of one check; columns it does not have are NULL."""
        tags = [(F.col(c) if c in found.columns else F.lit(None)).cast("string").alias(c) for c in ("inverter_id", "status")]
        return found.select(F.lit(check).alias("check"), "plant_id", *tags, F.col(value).cast("double").alias("value"))

    span = checks.agg(_slots(F.min("first_time"), F.max("last_time"), cfg).alias("slots"))
    complete = checks.select("plant_id", "inverter_id", "actual").crossJoin(F.broadcast(span)).select(
        "plant_id", "inverter_id", _pct_complete(F.col("actual"), F.col("slots")).alias("pct_complete")
    )
    plants = checks.groupBy("plant_id").agg(
        round_half_up(ratio(F.sum("ratio_sum"), F.sum("n_ratios")), 3).alias("avg_ac_dc_ratio"),
        *(F.sum(c).alias(c) for c in ("night_power_readings", "readings_without_weather", *STATUSES)),
    )
    counts = F.array(*(F.struct(F.lit(s).alias("status"), F.col(s).alias("value")) for s in STATUSES))
    statuses = plants.select("plant_id", F.inline(counts)).where("value > 0")
    return (
        tagged(complete.orderBy(F.col("pct_complete").asc_nulls_first(), "inverter_id").limit(k), "completeness", "pct_complete")
        .unionByName(tagged(plants.where(F.col("avg_ac_dc_ratio").isNotNull()), "ac_dc_ratio", "avg_ac_dc_ratio"))
        .unionByName(
            tagged(
                checks.where("zero_readings > 0").orderBy(F.col("zero_readings").desc(), "inverter_id").limit(k),
                "daytime_outages", "zero_readings",
            )
        )
        .unionByName(tagged(plants.where("night_power_readings > 0"), "night_power", "night_power_readings"))
        .unionByName(tagged(plants.where("readings_without_weather > 0"), "missing_weather", "readings_without_weather"))
        .unionByName(tagged(statuses, "status_counts", "value"))
    )


def _rule_counts(df: DataFrame, table: str, key: list[str], required: list[str], references: dict[str, DataFrame]) -> DataFrame:
    """Violations of all rules of one table from one pass over it.

    Rows are counted per key, then per referencing value, of which there are
    few, so the references are looked up once for each value.
    """
    columns = list(dict.fromkeys([*key, *required, *references]))
    counted = df.groupBy(*columns).agg(F.count("*").alias("n"))
    nulls = [F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("n"))), F.lit(0)).alias(f"not_null:{c}") for c in required]
    if set(columns) == set(key):
        repeated = F.count_if(F.col("n") > 1).alias("pk")
    else:  # a key may occur with several values of the other columns
        counted = counted.withColumn("times", F.sum("n").over(Window.partitionBy(*key)))
        counted = counted.withColumn("first", F.row_number().over(Window.partitionBy(*key).orderBy(*columns)) == 1)
        repeated = F.count_if(F.col("first") & (F.col("times") > 1)).alias("pk")
    orphans = []
    by_value = list(references) or [F.lit(0).alias("all_rows")]
    per_value = counted.groupBy(*by_value).agg(repeated, *nulls, F.sum("n").alias("n"))
    for column, parent in references.items():
        known = parent.select(F.col(column).alias(column)).distinct().withColumn(f"__{column}", F.lit(True))
        per_value = per_value.join(known, column, "left")
        orphan = F.col(column).isNotNull() & F.col(f"__{column}").isNull()
        orphans.append(F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias(f"fk:{column}"))
    rules = ["pk", *(f"not_null:{c}" for c in required)]
    totals = per_value.agg(*(F.coalesce(F.sum(F.col(f"`{r}`")), F.lit(0)).alias(r) for r in rules), *orphans)
    pairs = [F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").cast("bigint").alias("violations")) for r in totals.columns]
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs)))


def check_constraints(plants: DataFrame, inverters: DataFrame, generation: DataFrame, weather: DataFrame) -> DataFrame:
    """Keys, required columns and references of the four base tables, zero counts included.

    ``pk`` counts key values that occur in more than one row; ``not_null``
    counts NULL rows; ``fk`` counts non-NULL child rows missing from the
    parent. Each table is read once, and only its key columns are.
    """
    parts = [
        _rule_counts(plants, "plants", ["plant_id"], [], {}),
        _rule_counts(inverters, "inverters", ["inverter_id"], ["plant_id"], {"plant_id": plants}),
        _rule_counts(generation, "generation", ["reading_time", "inverter_id"], ["reading_time", "inverter_id"], {"inverter_id": inverters}),
        _rule_counts(weather, "weather", ["reading_time", "plant_id"], ["reading_time", "plant_id"], {"plant_id": plants}),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def down_readings_per_day(readings_df: DataFrame) -> DataFrame:
    """Per plant day: the most inverters down at one reading time."""
    concurrent = (
        readings_df.where(F.col("status") == F.lit(STATUS_DOWN))
        .groupBy("plant_id", "reading_time")
        .agg(F.count(F.lit(1)).alias("down_now"))
    )
    return concurrent.groupBy("plant_id", F.to_date("reading_time").alias("day")).agg(
        F.max("down_now").alias("max_concurrent")
    )
