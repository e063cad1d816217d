"""Structured Streaming jobs: ingest, cleanse and keep reports current."""
