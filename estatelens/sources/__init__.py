"""Declared schemas of the metadata sources and a reader that never infers."""

from estatelens.sources.reader import EstateSource, SourceUnavailable
from estatelens.sources.schemas import SOURCE_SCHEMAS

__all__ = ["EstateSource", "SourceUnavailable", "SOURCE_SCHEMAS"]
