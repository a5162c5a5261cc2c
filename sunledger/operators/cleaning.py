"""Cleaning: DC unit repair, time parsing, renaming, first-line-wins dedupe
and the plant and inverter dimensions.

The order matters and follows the loggers' faults: the DC unit test looks at
every raw line (repeats included) before anything is deduplicated, the
repair divides a flagged plant's DC once, and only then is each reading
reduced to its first line in file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import parse_reading_time, ratio
from sunledger.operators.partitions import partition_by_rows
from sunledger.operators.quantiles import exact_quantile

GENERATION_KEY = ("reading_time", "inverter_id")
WEATHER_KEY = ("plant_id", "reading_time")
FILE_ORDER = ("source_file", "line_no")


def _line_ratios(raw_gen: DataFrame) -> DataFrame:
    """Every raw line's plant, with its AC/DC ratio where DC is positive and AC known."""
    usable = (F.col("DC_POWER") > 0) & F.col("AC_POWER").isNotNull()
    return raw_gen.select(
        F.col("PLANT_ID").alias("plant_id"),
        F.when(usable, ratio(F.col("AC_POWER"), F.col("DC_POWER"))).alias("ratio"),
    )


def _scale_report(medians: DataFrame, cfg: FleetConfig) -> DataFrame:
    return medians.select(
        "plant_id",
        "median_ratio",
        F.coalesce(F.col("median_ratio") < F.lit(cfg.dc_ratio_floor), F.lit(False)).alias("rescaled"),
    )


def dc_scale_report(raw_gen: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per plant, the exact median AC/DC ratio of its raw lines and whether DC is 10x.

    A plant whose lines never show positive DC gets a NULL median and is not
    rescaled; a median of exactly the floor is not rescaled either.
    """
    medians = exact_quantile(
        _line_ratios(raw_gen),
        ["plant_id"],
        "ratio",
        0.5,
        out="median_ratio",
        accuracy=cfg.quantile_accuracy,
        keep_empty=True,
    )
    return _scale_report(medians, cfg)


def dc_tests(raw_gen: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per plant, what decides whether its median AC/DC ratio is below the floor: one row, whatever the number of lines.

    n ratios, n_below of them below the floor, the largest below it and the
    smallest that is not. Tests of separate lines add up to the test of all
    of them (see dc_decision).
    """
    low = F.col("ratio") < F.lit(cfg.dc_ratio_floor)
    return _line_ratios(raw_gen).groupBy("plant_id").agg(
        F.count("ratio").alias("n"),
        F.count_if(low).alias("n_below"),
        F.max(F.when(low, F.col("ratio"))).alias("last_below"),
        F.min(F.when(~low, F.col("ratio"))).alias("first_above"),
    )


def dc_decision(tests: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Whether each plant's DC is rescaled, exactly as in dc_scale_report, from the dc_tests of any number of deliveries."""
    middle = F.col("last_below") + (F.col("first_above") - F.col("last_below")) * 0.5
    below, above = 2 * F.col("n_below"), F.col("n")
    return tests.groupBy("plant_id").agg(
        F.sum("n").alias("n"), F.sum("n_below").alias("n_below"), F.max("last_below").alias("last_below"), F.min("first_above").alias("first_above")
    ).select(
        "plant_id",
        # With as many ratios below the floor as above, the median lies halfway between the two nearest.
        F.when(below == above, F.coalesce(middle < F.lit(cfg.dc_ratio_floor), F.lit(False))).otherwise(below > above).alias("rescaled"),
    )


def approx_dc_scale_report(raw_gen: DataFrame, cfg: FleetConfig = DEFAULT, accuracy: int = 10_000) -> DataFrame:
    """The DC unit test with a one-pass approximate median (rank error n / accuracy)."""
    medians = (
        _line_ratios(raw_gen)
        .groupBy("plant_id")
        .agg(F.percentile_approx("ratio", 0.5, accuracy).alias("median_ratio"))
    )
    return _scale_report(medians, cfg)


def fix_dc_scale(raw_gen: DataFrame, report: DataFrame | None = None, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Divide the DC of every line of a rescaled plant by the divisor, once.

    The decision comes from ``report`` (by default the exact median test of
    ``raw_gen`` itself), so running the repair on its own output finds a
    healthy ratio and divides nothing again. AC and the yields are untouched.
    """
    if report is None:
        report = dc_scale_report(raw_gen, cfg)
    decision = report.select(F.col("plant_id").alias("PLANT_ID"), "rescaled")
    columns = raw_gen.columns
    return raw_gen.join(decision, "PLANT_ID", "left").select(
        *(
            F.when(F.col("rescaled"), F.col("DC_POWER") / F.lit(cfg.dc_scale_divisor))
            .otherwise(F.col("DC_POWER"))
            .alias("DC_POWER")
            if c == "DC_POWER"
            else F.col(c)
            for c in columns
        )
    )


def parse_reading_times(*logs: DataFrame) -> DataFrame:
    """Every distinct raw time text of the given logs with its parsed timestamp."""
    texts = logs[0].select(F.col("DATE_TIME").alias("date_time"))
    for df in logs[1:]:
        texts = texts.unionByName(df.select(F.col("DATE_TIME").alias("date_time")))
    return texts.distinct().select("date_time", parse_reading_time(F.col("date_time")).alias("reading_time"))


def normalize_generation(fixed_gen: DataFrame) -> DataFrame:
    """Repaired lines in the generation schema, file position kept for dedupe."""
    return fixed_gen.select(
        "source_file",
        "line_no",
        parse_reading_time(F.col("DATE_TIME")).alias("reading_time"),
        F.col("SOURCE_KEY").alias("inverter_id"),
        F.col("DC_POWER").alias("dc_power"),
        F.col("AC_POWER").alias("ac_power"),
        F.col("DAILY_YIELD").alias("daily_yield"),
        F.col("TOTAL_YIELD").alias("total_yield"),
    )


def normalize_weather(raw_weather: DataFrame) -> DataFrame:
    """Weather lines in the weather schema, each with its own plant id."""
    return raw_weather.select(
        "source_file",
        "line_no",
        parse_reading_time(F.col("DATE_TIME")).alias("reading_time"),
        F.col("PLANT_ID").alias("plant_id"),
        F.col("AMBIENT_TEMPERATURE").alias("ambient_temp"),
        F.col("MODULE_TEMPERATURE").alias("module_temp"),
        F.col("IRRADIATION").alias("irradiation"),
    )


def first_in_file_order(lines: DataFrame, key: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep, per key, the line with the smallest (source_file, line_no).

    Strings compare by code point. Copies of one line tie harmlessly since
    they are identical. Spark plans the ``row_number() = 1`` filter as a
    window group limit, so it drops losers before and after the shuffle.
    """
    first = Window.partitionBy(*key).orderBy(*(F.col(c).asc() for c in order))
    return lines.withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") == 1).drop("__rank")


def _first_lines(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """first_in_file_order in tasks of a bounded number of lines.

    The lines are dealt by key first. Otherwise each task that reads a log sorts
    all lines of its part of the files before the shuffle, to drop few of them.
    """
    return first_in_file_order(partition_by_rows(lines, lines.count(), *key), key)


def clean_generation(generation_lines: DataFrame) -> DataFrame:
    """One repaired reading per (reading_time, inverter_id), first line winning."""
    return _first_lines(generation_lines, GENERATION_KEY).select(
        "reading_time", "inverter_id", "dc_power", "ac_power", "daily_yield", "total_yield"
    )


def clean_weather(weather_lines: DataFrame) -> DataFrame:
    """One sensor reading per (reading_time, plant_id), first line winning."""
    return _first_lines(weather_lines, WEATHER_KEY).select(
        "reading_time", "plant_id", "ambient_temp", "module_temp", "irradiation"
    )


def build_plants(raw_gen: DataFrame) -> DataFrame:
    """Every plant that has inverter lines."""
    return raw_gen.select(F.col("PLANT_ID").alias("plant_id")).distinct()


def build_inverters(raw_gen: DataFrame) -> DataFrame:
    """Each distinct (inverter id, plant) pair; ids compare case-sensitively."""
    return raw_gen.select(F.col("SOURCE_KEY").alias("inverter_id"), F.col("PLANT_ID").alias("plant_id")).distinct()


def _dedupe_counts(lines: DataFrame, log: str, key: Sequence[str]) -> DataFrame:
    # Copies share their file position, so one row per position remains
    # after the first grouping, with the number of copies it had. All lines of
    # a reading are in one partition, where both groupings find them.
    lines = partition_by_rows(lines, lines.count(), "plant_id", *key)
    positions = lines.groupBy("plant_id", *key, *FILE_ORDER).agg(F.count(F.lit(1)).alias("copies"))
    kept = positions.groupBy("plant_id", *key).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("positions"))
    known = F.lit(True)
    for k in key:
        known = known & F.col(k).isNotNull()
    return kept.groupBy("plant_id").agg(
        F.sum("copies").alias("lines_read"),
        (F.sum("copies") - F.sum("positions")).alias("exact_repeats"),
        F.count_if(known).alias("rows_kept"),
    ).select(
        F.lit(log).alias("log"),
        "plant_id",
        "lines_read",
        "exact_repeats",
        (F.col("lines_read") - F.col("rows_kept") - F.col("exact_repeats")).alias("conflicting_repeats"),
        "rows_kept",
    )


def dedupe_summary(raw_gen: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Per log and plant: lines read, exact and conflicting repeats removed, rows kept."""
    gen = raw_gen.select(
        "source_file",
        "line_no",
        F.col("PLANT_ID").alias("plant_id"),
        parse_reading_time(F.col("DATE_TIME")).alias("reading_time"),
        F.col("SOURCE_KEY").alias("inverter_id"),
    )
    weather = raw_weather.select(
        "source_file",
        "line_no",
        F.col("PLANT_ID").alias("plant_id"),
        parse_reading_time(F.col("DATE_TIME")).alias("reading_time"),
    )
    return _dedupe_counts(gen, "generation", ["reading_time", "inverter_id"]).unionByName(
        _dedupe_counts(weather, "weather", ["reading_time"])
    )
