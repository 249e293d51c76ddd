"""Scans and sinks: landed inputs, bar tables, JSON records and CSV snapshots."""
