"""Shared job defaults. Jobs take the run date as an argument and never read the system clock."""

from datetime import date

# Default date to compute reports for.
RUN_DATE = date(2024, 2, 1)

# Default start date for replaying the response log.
FIRST_LOGGED_DAY = date(2023, 8, 1)

# Cache TTL in days; expired verdicts are looked up again.
MAX_CACHE_AGE_DAYS = 30

# Rate limit: the mean delay between requests required by the union catalog's terms of use.
SECONDS_PER_LOOKUP = 2.25
LOOKUPS_PER_HOUR = int(3600 / SECONDS_PER_LOOKUP)
