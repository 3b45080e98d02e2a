from cohortlens.sources.tables import (
    EVICTIONS_SCHEMA,
    LEGISLATORS_SCHEMA,
    TERMS_SCHEMA,
    ensure_checkpoint_dir,
    load,
    publish_view,
    read_declared,
    read_table,
    shared_dir,
    write_table,
)

__all__ = [
    "EVICTIONS_SCHEMA",
    "LEGISLATORS_SCHEMA",
    "TERMS_SCHEMA",
    "ensure_checkpoint_dir",
    "load",
    "publish_view",
    "read_declared",
    "read_table",
    "shared_dir",
    "write_table",
]
