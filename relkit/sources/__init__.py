"""Table schemas, readers and the shared folder jobs write to."""

from relkit.sources.tables import (
    SCHEMAS,
    TABLES,
    Reference,
    TableSpec,
    read_raw_tables,
    read_table,
)
from relkit.sources.workspace import job_folder, is_committed, shared_folder

__all__ = [
    "SCHEMAS",
    "TABLES",
    "Reference",
    "TableSpec",
    "read_raw_tables",
    "read_table",
    "job_folder",
    "is_committed",
    "shared_folder",
]
