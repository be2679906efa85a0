"""Structured Streaming jobs that keep the ledger and its summaries current."""
