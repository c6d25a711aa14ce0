"""Structured Streaming jobs: continuous ingest and running aggregates.

Every stream keeps its progress and state in a checkpoint folder and writes
its sink idempotently, so a stopped stream restarts where it left off
without loss or double counting. Late readings are never dropped (no
watermark): state is keyed by city (and day), which grows with the number of
cities and days, not with the number of readings.
"""
