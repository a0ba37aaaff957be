"""Inputs: Parquet tables and directories of text files."""

from lexicount.sources.output_folders import read_run_lines, run_folders
from lexicount.sources.tables import read_table, spread, table_path
from lexicount.sources.text import (
    qualified_uri,
    read_saved_count_files,
    read_text_lines,
    relative_path,
)

__all__ = [
    "qualified_uri",
    "read_run_lines",
    "read_saved_count_files",
    "read_table",
    "read_text_lines",
    "relative_path",
    "run_folders",
    "spread",
    "table_path",
]
