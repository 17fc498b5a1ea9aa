"""Restartable Structured Streaming jobs for the telemetry layers, the daily
operations table and the order replica."""
