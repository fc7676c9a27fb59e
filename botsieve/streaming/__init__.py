"""Structured Streaming jobs: registry stream, stateful detectors, landing and ingestion."""
