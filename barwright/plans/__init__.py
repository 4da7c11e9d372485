"""Run planning that does not modify the lake."""
