"""First-look profiling of raw tables and load checks of base tables.

Column names and types come from the table schemas; every count comes from
one aggregation over the table itself, so the work grows with the data and
nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from sunledger.functions.columns import is_missing_text


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its type, the row count and the column count."""
    frames = []
    for name, df in tables.items():
        columns = F.array(
            *(
                F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"))
                for field in df.schema.fields
            )
        )
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.inline(columns),
                "n_rows",
                F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
            )
        )
    return _union(frames)


def _missing(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    column = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        return is_missing_text(column)
    if isinstance(dtype, (DoubleType, FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column: NULL, NaN, or the text markers "", NA and NaN."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*(F.count_if(_missing(df, c)).alias(f"__{i}") for i, c in enumerate(df.columns)))
        pairs = F.array(
            *(
                F.struct(F.lit(c).alias("column_name"), F.col(f"__{i}").alias("n_missing"))
                for i, c in enumerate(df.columns)
            )
        )
        frames.append(counts.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    return _union(frames)


def preview_raw(tables: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` lines of each table in file order, repeated lines counted each time."""
    frames = []
    for name, df in tables.items():
        first = df.select("source_file", "line_no", "DATE_TIME", "PLANT_ID", "SOURCE_KEY").orderBy(
            "source_file", "line_no"
        ).limit(n)
        # Only the n rows left after the distributed top-k are numbered.
        order = Window.orderBy("source_file", "line_no")
        frames.append(
            first.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(order).alias("position"),
                "source_file",
                "line_no",
                "DATE_TIME",
                "PLANT_ID",
                "SOURCE_KEY",
            )
        )
    return _union(frames)


def _inverter_keys(*layouts: DataFrame) -> DataFrame:
    return _union([df.select("SOURCE_KEY") for df in layouts]).where(F.col("SOURCE_KEY").isNotNull())


def distinct_inverters(*layouts: DataFrame) -> DataFrame:
    """Exact number of distinct inverter ids, case-sensitive."""
    return _inverter_keys(*layouts).agg(F.count_distinct("SOURCE_KEY").alias("n_inverters"))


def approx_distinct_inverters(*layouts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct inverter count (standard error ``rsd``)."""
    return _inverter_keys(*layouts).agg(F.approx_count_distinct("SOURCE_KEY", rsd).cast("bigint").alias("n_inverters"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each base table."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    )
