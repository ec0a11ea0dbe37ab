"""Readers for the landed logger data: manifest tables, CSV folders and the registry."""

from tankline.sources.landed import (
    LandedTables,
    file_headers,
    read_landed,
    read_table,
    rejected_files,
    required_column_check,
)

__all__ = [
    "LandedTables",
    "file_headers",
    "read_landed",
    "read_table",
    "rejected_files",
    "required_column_check",
]
