"""Where lines come from: tables, text files, raw bytes and seeded generators."""

from lexicount.sources.tables import read_table
from lexicount.sources.text import (
    lines_of_text_column,
    lines_of_raw_bytes,
    read_text_files,
    scan_files_as_lines,
    split_paths,
)

__all__ = [
    "read_table",
    "lines_of_text_column",
    "lines_of_raw_bytes",
    "read_text_files",
    "scan_files_as_lines",
    "split_paths",
]
