"""Ingest, refine, audit and analyse daily market quotes with Spark."""
