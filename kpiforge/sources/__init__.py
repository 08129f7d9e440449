"""Raw sources: declared schemas, loaders, CSV seeds and published tables."""

from kpiforge.sources.schemas import (
    DEDUPLICATED_ON,
    EVENT_BUSINESS_COLUMNS,
    ORDER_BUSINESS_COLUMNS,
    RAW_SCHEMAS,
)
from kpiforge.sources.tables import (
    CSV_OPTIONS,
    SourceLoadError,
    conform,
    current_folder,
    new_work_dir,
    publish_table,
    publish_view,
    read_seed,
    read_source,
    read_table,
    work_root,
    write_seed,
)

__all__ = [
    "CSV_OPTIONS",
    "DEDUPLICATED_ON",
    "EVENT_BUSINESS_COLUMNS",
    "ORDER_BUSINESS_COLUMNS",
    "RAW_SCHEMAS",
    "SourceLoadError",
    "conform",
    "current_folder",
    "new_work_dir",
    "publish_table",
    "publish_view",
    "read_seed",
    "read_source",
    "read_table",
    "work_root",
    "write_seed",
]
