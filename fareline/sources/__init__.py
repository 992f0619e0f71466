"""Readers for the ride-operations tables, and the calendar built from a date range."""

from fareline.sources.calendar import build_calendar, calendar_for_trips
from fareline.sources.tables import Databases, Tables, load_databases, scan_catalog_table, scan_table, table_path

__all__ = [
    "Databases",
    "Tables",
    "build_calendar",
    "calendar_for_trips",
    "load_databases",
    "scan_catalog_table",
    "scan_table",
    "table_path",
]
