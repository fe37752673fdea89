"""Declared schemas and readers for the raw point-of-sale tables."""

from tillroll.sources.readers import PosTables, read_table, read_stream
from tillroll.sources.schemas import SCHEMAS

__all__ = ["PosTables", "read_table", "read_stream", "SCHEMAS"]
