"""Readers for the raw extracts and delivered files."""

from strata.sources.tables import (
    EXTRACT_FILES, TooManyRejects, load_extract, read_extract, read_source, read_sources,
)

__all__ = ["EXTRACT_FILES", "TooManyRejects", "load_extract", "read_extract", "read_source", "read_sources"]
