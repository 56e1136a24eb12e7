"""Spreadsheet workbooks as Spark tables: distributed reading, writing and sheet updates."""

from gridloom.api import workbook_writer, workbooks
from gridloom.session import get_session
from gridloom.sinks.export import write_workbooks
from gridloom.sinks.updates import update_workbooks
from gridloom.sources.workbooks import (
    cell, classify_rows, list_files, read_with_quarantine, read_workbooks, scan_cells, split_classified,
)

__all__ = [
    "cell", "classify_rows", "get_session", "list_files", "read_with_quarantine", "read_workbooks",
    "scan_cells", "split_classified", "update_workbooks", "workbook_writer", "workbooks", "write_workbooks",
]
