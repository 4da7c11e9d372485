"""Ingest vendor responses into the raw lake as typed bars."""
