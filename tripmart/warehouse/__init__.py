"""Storage layer for the star schema: a catalog database of external Parquet tables."""

from tripmart.warehouse.database import Warehouse
from tripmart.warehouse.tables import MonthlyTable, Table

__all__ = ["MonthlyTable", "Table", "Warehouse"]
