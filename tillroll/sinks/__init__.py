"""Sinks: CSV folders, warehouse (catalog) tables and versioned keyed tables."""
