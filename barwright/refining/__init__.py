"""Transform the raw lake into the published table, with one row per ticker and day."""
