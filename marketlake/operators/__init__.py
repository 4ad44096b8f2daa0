"""Operators that take and return DataFrames: dedup, series, reports, snapshots, ingest, risk, orders, clock."""
