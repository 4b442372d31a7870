"""Readers: landed CSV lines, landed files, CSV stages, Parquet tables, JDBC."""
from wharf.sources.jdbc import read_jdbc, read_jdbc_days, write_jdbc
from wharf.sources.stage import read_stage, write_stage
from wharf.sources.tables import read_catalog_table, read_table, table_path

__all__ = [
    "read_catalog_table",
    "read_jdbc",
    "read_jdbc_days",
    "read_stage",
    "read_table",
    "table_path",
    "write_jdbc",
    "write_stage",
]
