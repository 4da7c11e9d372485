"""Raw lake maintenance: migration, compaction and retention."""
