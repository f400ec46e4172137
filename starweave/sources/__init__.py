"""Declared source schemas, table loading and raw-file ingestion."""

from starweave.sources.schemas import MART_SCHEMAS, SOURCE_SCHEMAS
from starweave.sources.tables import Mart, Sources, load_mart, load_sources, read_table

__all__ = [
    "MART_SCHEMAS",
    "SOURCE_SCHEMAS",
    "Mart",
    "Sources",
    "load_mart",
    "load_sources",
    "read_table",
]
