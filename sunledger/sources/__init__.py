"""Raw log sources: Parquet log folders and headered CSV exports."""

from sunledger.sources.logs import (
    RAW_TABLES,
    RawLogs,
    load_raw_logs,
    read_generation,
    read_log_csv,
    read_weather,
)

__all__ = [
    "RAW_TABLES",
    "RawLogs",
    "load_raw_logs",
    "read_generation",
    "read_log_csv",
    "read_weather",
]
