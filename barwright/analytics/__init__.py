"""Indicators and statistics over daily bars and returns."""
