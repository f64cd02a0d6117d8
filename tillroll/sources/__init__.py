"""Table schemas, checked loading and committed writes."""

from tillroll.sources.schemas import DDL, TABLES, schema_of
from tillroll.sources.tables import SchemaMismatch, Tables, check_schema, read_table
from tillroll.sources.writes import (
    commit_parquet, commit_parquet_set, committed_batch, committed_parts, is_committed, read_bucketed, read_committed, stored,
)

__all__ = [
    "DDL", "TABLES", "schema_of", "SchemaMismatch", "Tables", "check_schema", "read_table",
    "commit_parquet", "commit_parquet_set", "committed_batch", "committed_parts", "is_committed", "read_bucketed", "read_committed", "stored",
]
