"""Reusable DataFrame operators: lookups, KPI aggregation, reports, data quality, statistics."""
