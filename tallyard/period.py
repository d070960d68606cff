"""The default reporting period, used when the caller does not specify one.

Jobs take time as an argument and never read the system clock, so every run is reproducible.
Scheduled runs pass their own values, and the CLI requires them.
"""

from datetime import date, datetime

AS_OF = datetime(2025, 3, 1, 0, 10)
FEED_END = datetime(2025, 3, 1, 0, 20)
LAST_COMPLETE_DAY = date(2025, 2, 28)
LAST_SETTLED_DAY = date(2025, 2, 27)
LAST_WEEK_START = date(2025, 2, 22)
RETENTION_START = datetime(2025, 1, 30)
