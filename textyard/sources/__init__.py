"""Sources and sinks: input tables, text files and ``key<TAB>value`` results."""

from textyard.sources.files import kv_lines, read_counts, read_lines, write_kv
from textyard.sources.lines import LINE_KEY, distinct_lines, document_lines, earliest_deliveries, to_lines
from textyard.sources.tables import checkpoint_root, read_table, state_location, table_path

__all__ = [
    "LINE_KEY",
    "checkpoint_root",
    "distinct_lines",
    "document_lines",
    "earliest_deliveries",
    "kv_lines",
    "read_counts",
    "read_lines",
    "read_table",
    "state_location",
    "table_path",
    "to_lines",
    "write_kv",
]
