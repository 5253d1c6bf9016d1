"""Structured Streaming jobs: landing-file ingest, stateful word counts,
restart-safe counters and event-time window pipelines."""
