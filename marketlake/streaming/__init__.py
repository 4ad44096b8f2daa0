"""Structured Streaming jobs: continuous history ingest and per-server clock calibration state."""
