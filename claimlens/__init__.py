"""Claims risk analytics for insurers, as PySpark DataFrame and Structured Streaming jobs."""

from claimlens.session import build_session
from claimlens.sources.tables import Tables
from claimlens.sources.warehouse import Warehouse, open_tables

__all__ = ["Tables", "Warehouse", "build_session", "open_tables"]
