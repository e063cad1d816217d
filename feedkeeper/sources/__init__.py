"""Readers and writers: topics, spool lines, ledgers, curated folders, JSON arrays."""
