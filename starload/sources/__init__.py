"""Reading source tables and keeping the warehouse's own tables."""

from starload.sources.store import TableStore
from starload.sources.tables import SourceTables

__all__ = ["SourceTables", "TableStore"]
