"""Sources and sinks: declared schemas, table readers and report writers."""

from flowlens.sources.readers import TradeTables, read_input, read_table, table_path
from flowlens.sources.schemas import INPUT_SCHEMAS
from flowlens.sources.writers import (
    current_run,
    publish_run,
    run_folder,
    shared_folder,
    work_folder,
    write_csv_report,
    write_table,
)

__all__ = [
    "INPUT_SCHEMAS",
    "TradeTables",
    "current_run",
    "publish_run",
    "read_input",
    "read_table",
    "run_folder",
    "shared_folder",
    "table_path",
    "work_folder",
    "write_csv_report",
    "write_table",
]
