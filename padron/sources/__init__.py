"""Readers of the stored tables and parsers of raw text lines and fetched
JSON bodies. Network fetching happens before Spark; these jobs start from
files and bodies already downloaded."""

from padron.sources.tables import read_table

__all__ = ["read_table"]
