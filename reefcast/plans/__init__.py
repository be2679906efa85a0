"""Whole jobs: ingest, sales page, product page and refreshes, writing tables."""
