"""Reading source tables with their declared schemas, and writing layer tables."""

from ledgerlens.sources.tables import (
    SOURCE_TABLES,
    SourceTables,
    csv_scan,
    csv_write,
    layer_write,
    read_source,
)

__all__ = ["SOURCE_TABLES", "SourceTables", "csv_scan", "csv_write", "layer_write", "read_source"]
