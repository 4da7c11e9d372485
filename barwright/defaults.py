"""Default values for optional job arguments."""

from datetime import date, datetime

INDEX_SYMBOL = "^ZQX"
KEY_PREFIX = "raw"
LOOKBACK_DAYS = 7
REFINE_JOB_NAME = "refine-daily-bars"
CATALOG_DATABASE = "barwright"
FILES_PER_BATCH = 256

# Default date and timestamp parameters for named queries.
SCHEDULED_DAY = date(2025, 3, 28)
FIRST_NIGHTLY_RUN_DATE = date(2025, 3, 27)
FIRST_PUBLISHED_AT = datetime(2025, 3, 17)
RANGE_START = date(2025, 2, 3)
RANGE_END = date(2025, 2, 28)
TRAINING_CUTOFF = date(2025, 3, 1)
