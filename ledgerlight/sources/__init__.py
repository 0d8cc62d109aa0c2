"""Reading raw entities and writing result tables."""

from ledgerlight.sources.tables import (
    append_union,
    export_snapshot,
    path_exists,
    read_entity,
    read_table,
    roundtrip,
    run_folder,
    write_new_table,
    write_table,
)

__all__ = [
    "append_union",
    "export_snapshot",
    "path_exists",
    "read_entity",
    "read_table",
    "roundtrip",
    "run_folder",
    "write_new_table",
    "write_table",
]
