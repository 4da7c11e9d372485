"""Models fitted to historical bars and returns."""
