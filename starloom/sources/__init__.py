"""Sources and sinks: parquet tables, headered CSV and JDBC databases."""
from starloom.sources.tables import read_table, table_path, write_and_reload, write_parquet

__all__ = [
    "read_table",
    "table_path",
    "write_and_reload",
    "write_parquet",
]
