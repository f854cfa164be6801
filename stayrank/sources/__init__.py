"""Reading the raw source tables and writing the keyed build tables."""

from stayrank.sources.readers import read_source, read_sources, check_sources
from stayrank.sources.schemas import SOURCE_SCHEMAS, SOURCE_NAMES

__all__ = ["read_source", "read_sources", "check_sources", "SOURCE_SCHEMAS", "SOURCE_NAMES"]
