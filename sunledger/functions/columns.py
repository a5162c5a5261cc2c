"""Column expressions shared by the operators.

All are built from Spark's own functions so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig

# Logger time layouts: year-first with seconds, or day-first without.
# One-letter fields also accept unpadded day, month and hour values.
YEAR_FIRST_LAYOUT = "yyyy-M-d H:mm:ss"
DAY_FIRST_LAYOUT = "d-M-yyyy H:mm"

# Text cells that mean "no value" in the second vendor's export.
MISSING_TEXT = ("", "NA", "NaN")

STATUS_OK = "ok"
STATUS_DOWN = "down"
STATUS_SUSPECT = "suspect"
STATUSES = (STATUS_OK, STATUS_DOWN, STATUS_SUSPECT)


def parse_reading_time(text: Column) -> Column:
    """Zone-less timestamp from either logger layout.

    Text starting with four digits is year-month-day with seconds, anything
    else day-month-year without. The value is wall-clock time with no zone,
    so no daylight-saving shift applies. Text fitting neither layout raises
    an error instead of turning into NULL.
    """
    parsed = F.when(
        text.rlike("^[0-9]{4}"), F.to_timestamp_ntz(text, F.lit(YEAR_FIRST_LAYOUT))
    ).otherwise(F.to_timestamp_ntz(text, F.lit(DAY_FIRST_LAYOUT)))
    failed = F.raise_error(F.concat(F.lit("unparseable reading time: "), text)).cast("timestamp_ntz")
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(parsed, failed))


def reading_time_or_null(text: Column) -> Column:
    """parse_reading_time with NULL for text that fits neither layout or names no real date and time."""
    year_first = text.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$")
    day_first = text.rlike("^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-5][0-9]$")
    part = lambda i: F.get(F.split(text, "[- :]"), F.lit(i)).try_cast("int")
    return F.when(year_first, F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), part(5))).when(
        day_first, F.try_make_timestamp_ntz(part(2), part(1), part(0), part(3), part(4), F.lit(0))
    )


def nan_to_null(value: Column) -> Column:
    """A double where NaN becomes NULL."""
    return F.nanvl(value, F.lit(None).cast("double"))


def text_to_double(text: Column) -> Column:
    """Decimal text to double; the missing-value markers become NULL."""
    return F.when(text.isNull() | text.isin(*MISSING_TEXT), F.lit(None).cast("double")).otherwise(
        nan_to_null(text.cast("double"))
    )


def is_number_or_missing(text: Column) -> Column:
    """Whether text is a decimal number, with or without exponent, or a missing-value marker."""
    return is_missing_text(text) | text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def is_missing_text(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_TEXT)


def round_half_up(value: Column, scale: int = 0) -> Column:
    """Round half away from zero, returning a double."""
    return F.round(value, scale).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that is NULL on a zero or NULL divisor, in ANSI mode too."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def reading_status(irradiation: Column, ac_power: Column, cfg: FleetConfig = DEFAULT) -> Column:
    """'down' in sun with zero output, 'suspect' for output without sun, else 'ok'.

    NULL or negative inputs fall through to 'ok'.
    """
    return (
        F.when((irradiation > cfg.sun_up) & (ac_power == 0), F.lit(STATUS_DOWN))
        .when((irradiation == 0) & (ac_power > 0), F.lit(STATUS_SUSPECT))
        .otherwise(F.lit(STATUS_OK))
    )


def unit_output(irradiation: Column, module_temp: Column, cfg: FleetConfig = DEFAULT) -> Column:
    """PVWatts DC power per kW of capacity (irradiation in kW/m2, temperature in C).

    power = irradiation x (1 + temp_coeff x (module_temp - temp_ref)),
    with no clipping and no inverter-efficiency term.
    """
    return irradiation * (F.lit(1.0) + F.lit(cfg.temp_coeff) * (module_temp - F.lit(cfg.temp_ref)))


def energy_kwh(power_sum: Column, cfg: FleetConfig = DEFAULT) -> Column:
    """Energy of a sum of interval power readings (kW) in kWh."""
    return power_sum / F.lit(cfg.readings_per_hour)
