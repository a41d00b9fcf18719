"""Readers for the raw ride tables (Parquet or CSV exports) and the ingest job."""

from ridelens.sources.tables import (
    DRIVERS_SCHEMA,
    RIDE_EVENTS_SCHEMA,
    RIDES_SCHEMA,
    RAW_SCHEMAS,
    STAGES,
    read_table,
)

__all__ = ["DRIVERS_SCHEMA", "RIDES_SCHEMA", "RIDE_EVENTS_SCHEMA", "RAW_SCHEMAS", "STAGES", "read_table"]
