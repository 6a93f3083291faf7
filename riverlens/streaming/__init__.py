"""Structured Streaming jobs: continuous delivery ingest and monthly means."""
