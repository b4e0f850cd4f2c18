"""Date constants for the predefined queries. Library functions take their dates as arguments."""

from datetime import date, datetime

FIRST_DAY = date(2026, 1, 1)
LAST_DAY = date(2026, 6, 30)
TODAY = date(2026, 7, 1)
START_OF_JUNE = datetime(2026, 6, 1)

# Timestamps of the runs after Q1, after H1, and for the subsequent data delivery.
QUARTER_RUN_TIME = datetime(2026, 4, 1)
HALF_YEAR_RUN_TIME = datetime(2026, 7, 1)
DELIVERY_RUN_TIME = datetime(2026, 7, 1, 12)

# First and last batch of the period in which the source sent unparseable dates.
BAD_BATCH_PERIOD = (datetime(2026, 3, 17, 12), datetime(2026, 3, 19))
