"""Typed scans of the car-pool tables and importers of legacy and spreadsheet inputs."""

from motorpool.sources.tables import load_table, table_path

__all__ = ["load_table", "table_path"]
