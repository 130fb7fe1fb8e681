"""Default dates for the folder-level queries.

The library never uses the system clock to compute a result, so every run is reproducible.
"""

from datetime import date, datetime

# The extraction date of the stored tables, and the first weekly fraud check after it.
SNAPSHOT_DATE = date(2025, 7, 1)
FIRST_CHECK_AFTER_SNAPSHOT = datetime(2025, 7, 6, 2)

# The end of the quarter that the feeds cover, and the first weekly fraud check after it.
FEEDS_CLOSED_AT = datetime(2025, 10, 1)
FIRST_CHECK_AFTER_FEEDS = datetime(2025, 10, 5, 2)

# The latest year-end close, used as the as-of time for restated statuses and as the forecast origin.
YEAR_END_CLOSE = datetime(2025, 1, 1)
FORECAST_ORIGIN = YEAR_END_CLOSE.date()

# Models are trained on claims filed before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 7, 1)
