"""Data sources: Parquet folders, a SQL database or existing DataFrames."""

from closebook.sources.base import FrameSource, Source
from closebook.sources.parquet import ParquetSource, SourceLike, open_source

__all__ = ["FrameSource", "ParquetSource", "Source", "SourceLike", "open_source"]
