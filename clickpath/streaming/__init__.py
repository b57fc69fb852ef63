"""Structured Streaming jobs: feed ingest and session analytics as data arrives."""
