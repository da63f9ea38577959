"""Schema-checked readers and partitioned writers (the engine's only I/O)."""

from ledgerloom.sources.tables import (
    SchemaMismatchError,
    check_schema,
    read_table,
    table_path,
)
from ledgerloom.sources.sinks import (
    JobOutput,
    read_back,
    replace_partitions,
    work_root,
    write_table,
)

__all__ = [
    "JobOutput",
    "SchemaMismatchError",
    "check_schema",
    "read_back",
    "read_table",
    "replace_partitions",
    "table_path",
    "work_root",
    "write_table",
]
