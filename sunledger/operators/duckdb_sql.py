"""DuckDB statements of what each query returns, written independently of the
Spark operators as a cross-check.

Each statement reads the raw log tables ``power_log``, ``power_log_alt`` and
``weather_log`` registered as views under those names. The shared steps are
common table expressions composed below. Conventions that keep DuckDB's
answers equal to Spark's: divisors go through ``NULLIF(x, 0)`` (Spark's
``try_divide`` is NULL there), rounded values get ``+ 0`` (DuckDB keeps a
negative zero), NULL ordering is always written out, and literals that meet
doubles are written as doubles.
"""

from __future__ import annotations

# Time text: year-first with seconds, otherwise day-first without.
_PARSE = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}') THEN strptime({c}, '%Y-%m-%d %H:%M:%S') "
    "ELSE strptime({c}, '%d-%m-%Y %H:%M') END"
)


def _parse(column: str) -> str:
    return _PARSE.format(c=column)


def _is_nan(column: str) -> str:
    # NaN is tested through its text: DuckDB folds isnan() on Parquet
    # columns whose statistics carry no NaN count.
    return f"lower(CAST({column} AS VARCHAR)) IN ('nan', '-nan')"


def _nan_null(column: str) -> str:
    return f"CASE WHEN {_is_nan(column)} THEN NULL ELSE {column} END AS {column}"


def _text_double(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} IN ('', 'NA', 'NaN') THEN NULL ELSE TRY_CAST({column} AS DOUBLE) END AS {column}"


_MEASURES = ("DC_POWER", "AC_POWER", "DAILY_YIELD", "TOTAL_YIELD")
_UNIT = "(irradiation * (1 + (-0.004::DOUBLE) * (module_temp - 25::DOUBLE)))"

RAW_GENERATION_CTE = f"""raw_generation AS (
  SELECT source_file, line_no, DATE_TIME, PLANT_ID, SOURCE_KEY, {", ".join(_nan_null(c) for c in _MEASURES)}
  FROM power_log
  UNION ALL
  SELECT source_file, line_no, DATE_TIME, PLANT_ID, SOURCE_KEY, {", ".join(_text_double(c) for c in _MEASURES)}
  FROM power_log_alt
)"""

RAW_WEATHER_CTE = f"""raw_weather AS (
  SELECT source_file, line_no, DATE_TIME, PLANT_ID,
         {", ".join(_nan_null(c) for c in ("AMBIENT_TEMPERATURE", "MODULE_TEMPERATURE", "IRRADIATION"))}
  FROM weather_log
)"""

DC_SCALE_CTE = """line_ratio AS (
  SELECT PLANT_ID AS plant_id, AC_POWER / DC_POWER AS ratio
  FROM raw_generation WHERE DC_POWER > 0 AND AC_POWER IS NOT NULL
),
ratio_median AS (
  SELECT plant_id, quantile_cont(ratio, 0.5) AS median_ratio FROM line_ratio GROUP BY plant_id
),
dc_scale_report AS (
  SELECT p.plant_id, m.median_ratio, coalesce(m.median_ratio < 0.5::DOUBLE, false) AS rescaled
  FROM (SELECT DISTINCT PLANT_ID AS plant_id FROM raw_generation) p
  LEFT JOIN ratio_median m ON m.plant_id = p.plant_id
)"""

FIXED_GENERATION_CTE = """fixed_generation AS (
  SELECT g.source_file, g.line_no, g.DATE_TIME, g.PLANT_ID, g.SOURCE_KEY,
         CASE WHEN r.rescaled THEN g.DC_POWER / 10::DOUBLE ELSE g.DC_POWER END AS DC_POWER,
         g.AC_POWER, g.DAILY_YIELD, g.TOTAL_YIELD
  FROM raw_generation g LEFT JOIN dc_scale_report r ON r.plant_id = g.PLANT_ID
)"""

CLEAN_TABLES_CTE = f"""generation_lines AS (
  SELECT source_file, line_no, {_parse("DATE_TIME")} AS reading_time, SOURCE_KEY AS inverter_id,
         DC_POWER AS dc_power, AC_POWER AS ac_power, DAILY_YIELD AS daily_yield, TOTAL_YIELD AS total_yield
  FROM fixed_generation
),
clean_generation AS (
  SELECT reading_time, inverter_id, dc_power, ac_power, daily_yield, total_yield FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_time, inverter_id ORDER BY source_file, line_no) AS rn
    FROM generation_lines) WHERE rn = 1
),
weather_lines AS (
  SELECT source_file, line_no, {_parse("DATE_TIME")} AS reading_time, PLANT_ID AS plant_id,
         AMBIENT_TEMPERATURE AS ambient_temp, MODULE_TEMPERATURE AS module_temp, IRRADIATION AS irradiation
  FROM raw_weather
),
clean_weather AS (
  SELECT reading_time, plant_id, ambient_temp, module_temp, irradiation FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_time, plant_id ORDER BY source_file, line_no) AS rn
    FROM weather_lines) WHERE rn = 1
),
plants AS (SELECT DISTINCT PLANT_ID AS plant_id FROM raw_generation),
inverters AS (SELECT DISTINCT SOURCE_KEY AS inverter_id, PLANT_ID AS plant_id FROM raw_generation)"""


_CHAINS = {
    "raw": [RAW_GENERATION_CTE, RAW_WEATHER_CTE],
    "fixed": [RAW_GENERATION_CTE, RAW_WEATHER_CTE, DC_SCALE_CTE, FIXED_GENERATION_CTE],
    "clean": [RAW_GENERATION_CTE, RAW_WEATHER_CTE, DC_SCALE_CTE, FIXED_GENERATION_CTE, CLEAN_TABLES_CTE],
}


def _query(chain: str, body: str, extra: str = "") -> str:
    """A statement over the named chain of steps, with optional extra steps."""
    steps = [*_CHAINS[chain], *([extra.strip()] if extra else [])]
    return "WITH " + ",\n".join(steps) + "\n" + body.strip()


READ_GENERATION_SQL = _query("raw", "SELECT * FROM raw_generation")
READ_WEATHER_SQL = _query("raw", "SELECT * FROM raw_weather")
PARSE_READING_TIMES_SQL = f"""
SELECT date_time, {_parse("date_time")} AS reading_time FROM (
  SELECT DATE_TIME AS date_time FROM power_log UNION
  SELECT DATE_TIME FROM power_log_alt UNION
  SELECT DATE_TIME FROM weather_log)
"""
DC_SCALE_REPORT_SQL = _query("fixed", "SELECT * FROM dc_scale_report")
FIX_DC_SCALE_SQL = _query("fixed", "SELECT * FROM fixed_generation")
NORMALIZE_GENERATION_SQL = _query(
    "clean",
    "SELECT source_file, line_no, reading_time, inverter_id, dc_power, ac_power, daily_yield, total_yield FROM generation_lines",
)
NORMALIZE_WEATHER_SQL = _query("clean", "SELECT * FROM weather_lines")
CLEAN_GENERATION_SQL = _query("clean", "SELECT * FROM clean_generation")
CLEAN_WEATHER_SQL = _query("clean", "SELECT * FROM clean_weather")
BUILD_PLANTS_SQL = _query("clean", "SELECT * FROM plants")
BUILD_INVERTERS_SQL = _query("clean", "SELECT * FROM inverters")
TABLE_ROW_COUNTS_SQL = _query(
    "clean",
    """
SELECT 'plants' AS table_name, COUNT(*) AS n_rows FROM plants UNION ALL
SELECT 'inverters', COUNT(*) FROM inverters UNION ALL
SELECT 'generation', COUNT(*) FROM clean_generation UNION ALL
SELECT 'weather', COUNT(*) FROM clean_weather
""",
)
CHECK_CONSTRAINTS_SQL = _query(
    "clean",
    """
SELECT 'plants' AS table_name, 'pk' AS rule,
       CAST(coalesce((SELECT COUNT(*) FROM (SELECT 1 FROM plants GROUP BY plant_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'inverters', 'pk',
       CAST(coalesce((SELECT COUNT(*) FROM (SELECT 1 FROM inverters GROUP BY inverter_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'generation', 'pk',
       CAST(coalesce((SELECT COUNT(*) FROM (SELECT 1 FROM clean_generation GROUP BY reading_time, inverter_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'weather', 'pk',
       CAST(coalesce((SELECT COUNT(*) FROM (SELECT 1 FROM clean_weather GROUP BY reading_time, plant_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'inverters', 'not_null:plant_id', (SELECT COUNT(*) FROM inverters WHERE plant_id IS NULL)
UNION ALL SELECT 'generation', 'not_null:reading_time', (SELECT COUNT(*) FROM clean_generation WHERE reading_time IS NULL)
UNION ALL SELECT 'generation', 'not_null:inverter_id', (SELECT COUNT(*) FROM clean_generation WHERE inverter_id IS NULL)
UNION ALL SELECT 'weather', 'not_null:reading_time', (SELECT COUNT(*) FROM clean_weather WHERE reading_time IS NULL)
UNION ALL SELECT 'weather', 'not_null:plant_id', (SELECT COUNT(*) FROM clean_weather WHERE plant_id IS NULL)
UNION ALL SELECT 'inverters', 'fk:plant_id',
       (SELECT COUNT(*) FROM inverters c WHERE c.plant_id IS NOT NULL AND c.plant_id NOT IN (SELECT plant_id FROM plants WHERE plant_id IS NOT NULL))
UNION ALL SELECT 'generation', 'fk:inverter_id',
       (SELECT COUNT(*) FROM clean_generation c WHERE c.inverter_id IS NOT NULL AND c.inverter_id NOT IN (SELECT inverter_id FROM inverters WHERE inverter_id IS NOT NULL))
UNION ALL SELECT 'weather', 'fk:plant_id',
       (SELECT COUNT(*) FROM clean_weather c WHERE c.plant_id IS NOT NULL AND c.plant_id NOT IN (SELECT plant_id FROM plants WHERE plant_id IS NOT NULL))
""",
)
DEDUPE_SUMMARY_SQL = _query(
    "raw",
    f"""
SELECT 'generation' AS log, PLANT_ID AS plant_id, COUNT(*) AS lines_read,
       COUNT(*) - COUNT(DISTINCT (source_file, line_no)) AS exact_repeats,
       COUNT(*) - COUNT(DISTINCT ({_parse("DATE_TIME")}, SOURCE_KEY)) - (COUNT(*) - COUNT(DISTINCT (source_file, line_no))) AS conflicting_repeats,
       COUNT(DISTINCT ({_parse("DATE_TIME")}, SOURCE_KEY)) AS rows_kept
FROM raw_generation GROUP BY PLANT_ID
UNION ALL
SELECT 'weather', PLANT_ID, COUNT(*),
       COUNT(*) - COUNT(DISTINCT (source_file, line_no)),
       COUNT(*) - COUNT(DISTINCT {_parse("DATE_TIME")}) - (COUNT(*) - COUNT(DISTINCT (source_file, line_no))),
       COUNT(DISTINCT {_parse("DATE_TIME")})
FROM raw_weather GROUP BY PLANT_ID
""",
)
DISTINCT_INVERTERS_SQL = """
SELECT COUNT(DISTINCT SOURCE_KEY) AS n_inverters FROM (
  SELECT SOURCE_KEY FROM power_log UNION ALL SELECT SOURCE_KEY FROM power_log_alt)
"""
LIST_PLANTS_SQL = BUILD_PLANTS_SQL


_RAW_COLUMNS = {
    "power_log": [("source_file", "string"), ("line_no", "bigint"), ("DATE_TIME", "string"), ("PLANT_ID", "bigint"),
                  ("SOURCE_KEY", "string"), ("DC_POWER", "double"), ("AC_POWER", "double"), ("DAILY_YIELD", "double"),
                  ("TOTAL_YIELD", "double")],
    "power_log_alt": [("source_file", "string"), ("line_no", "bigint"), ("SOURCE_KEY", "string"), ("DATE_TIME", "string"),
                      ("AC_POWER", "string"), ("DC_POWER", "string"), ("TOTAL_YIELD", "string"), ("DAILY_YIELD", "string"),
                      ("PLANT_ID", "bigint"), ("INVERTER_TEMP", "string"), ("EVENT_TEXT", "string")],
    "weather_log": [("source_file", "string"), ("line_no", "bigint"), ("DATE_TIME", "string"), ("PLANT_ID", "bigint"),
                    ("SOURCE_KEY", "string"), ("AMBIENT_TEMPERATURE", "double"), ("MODULE_TEMPERATURE", "double"),
                    ("IRRADIATION", "double")],
}


def _missing_condition(column: str, dtype: str) -> str:
    if dtype == "string":
        return f'"{column}" IS NULL OR "{column}" IN (\'\', \'NA\', \'NaN\')'
    if dtype == "double":
        quoted = f'"{column}"'
        return f"{quoted} IS NULL OR {_is_nan(quoted)}"
    return f'"{column}" IS NULL'


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {_missing_condition(column, dtype)}) AS n_missing FROM {table}"
    for table, columns in _RAW_COLUMNS.items()
    for column, dtype in columns
)
PROFILE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type, "
    f"(SELECT COUNT(*) FROM {table}) AS n_rows, {len(columns)}::BIGINT AS n_columns"
    for table, columns in _RAW_COLUMNS.items()
    for column, dtype in columns
)
EXPLORE_RAW_FILES_SQL = f"""
SELECT s.table_name, s.column_name, s.data_type, s.n_rows, s.n_columns, m.n_missing
FROM ({PROFILE_SHAPE_SQL}) s JOIN ({NULL_COUNTS_SQL}) m ON m.table_name = s.table_name AND m.column_name = s.column_name
"""
PREVIEW_RAW_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{table}' AS table_name,
       CAST(row_number() OVER (ORDER BY source_file, line_no) AS INTEGER) AS position,
       source_file, line_no, DATE_TIME, PLANT_ID, SOURCE_KEY FROM {table}) WHERE position <= 5"""
    for table in _RAW_COLUMNS
)

# Query name -> statement, for every query whose result these statements fix.
STATEMENTS: dict[str, str] = {
    "read_generation": READ_GENERATION_SQL,
    "read_weather": READ_WEATHER_SQL,
    "parse_reading_times": PARSE_READING_TIMES_SQL,
    "dc_scale_report": DC_SCALE_REPORT_SQL,
    "fix_dc_scale": FIX_DC_SCALE_SQL,
    "normalize_generation": NORMALIZE_GENERATION_SQL,
    "normalize_weather": NORMALIZE_WEATHER_SQL,
    "clean_generation": CLEAN_GENERATION_SQL,
    "clean_weather": CLEAN_WEATHER_SQL,
    "build_plants": BUILD_PLANTS_SQL,
    "build_inverters": BUILD_INVERTERS_SQL,
    "list_plants": LIST_PLANTS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "ingest_telemetry": TABLE_ROW_COUNTS_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "dedupe_summary": DEDUPE_SUMMARY_SQL,
    "distinct_inverters": DISTINCT_INVERTERS_SQL,
    "profile_shape": PROFILE_SHAPE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "explore_raw_files": EXPLORE_RAW_FILES_SQL,
    "preview_raw": PREVIEW_RAW_SQL,
    "stream_ingest_generation": CLEAN_GENERATION_SQL,
    "incremental_ingest_upsert": CLEAN_GENERATION_SQL,
}
