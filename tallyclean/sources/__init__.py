"""Readers and writers: stored tables, raw text lines, the region registry, report files."""
from tallyclean.sources.registry import reference_regions
from tallyclean.sources.tables import read_table

__all__ = [
    "read_table",
    "reference_regions",
]
