"""Sources and sinks: Parquet extracts, CSV, workbooks, JDBC, upserts and partition reloads."""
from millworks.sources.tables import MillTables

__all__ = ["MillTables"]
