"""Sources and sinks: stored tables, raw text and CSV files, Parquet writers."""

from contrail.sources.files import scan_csv, scan_text_lines
from contrail.sources.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    CORRECTABLE_COLUMNS,
    CORRECTIONS_SCHEMA,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS_SCHEMA,
    LINE_SCHEMA,
    LOG_HEADER,
)
from contrail.sources.tables import (
    read_airlines,
    read_airports,
    read_corrections,
    read_flight_csv_lines,
    read_flight_log,
    read_flights,
    read_table,
    table_path,
)
from contrail.sources.writers import stored, write_partitioned

__all__ = [
    "AIRLINES_SCHEMA",
    "AIRPORTS_SCHEMA",
    "CORRECTABLE_COLUMNS",
    "CORRECTIONS_SCHEMA",
    "FLIGHT_COLUMNS",
    "FLIGHT_KEY",
    "FLIGHTS_SCHEMA",
    "LINE_SCHEMA",
    "LOG_HEADER",
    "read_airlines",
    "read_airports",
    "read_corrections",
    "read_flight_csv_lines",
    "read_flight_log",
    "read_flights",
    "read_table",
    "scan_csv",
    "scan_text_lines",
    "table_path",
    "write_partitioned",
    "stored",
]
