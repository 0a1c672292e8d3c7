"""Reading and writing the offer tables: Parquet scans, CSV exports and the catalog store."""

from stagewise.sources.tables import OfferTables, read_table, table_path

__all__ = ["OfferTables", "read_table", "table_path"]
