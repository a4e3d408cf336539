"""Table schemas, readers and the ingest normalization."""

from fraudframe.sources.ingest import (
    SchemaMismatch, check_schema, csv_scan, ingest_raw_tables, load_tables, normalize,
    read_raw, read_table, table_path,
)
from fraudframe.sources.tables import (
    MISSING_TOKENS, NUMERIC_FEATURES, RAW_TABLES, SCHEMAS, SOURCE_TABLES, TABLE_KEYS,
    V_COLUMNS,
)

__all__ = [
    "SchemaMismatch", "check_schema", "csv_scan", "ingest_raw_tables", "load_tables",
    "normalize", "read_raw", "read_table", "table_path", "MISSING_TOKENS",
    "NUMERIC_FEATURES", "RAW_TABLES", "SCHEMAS", "SOURCE_TABLES", "TABLE_KEYS", "V_COLUMNS",
]
