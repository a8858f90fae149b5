"""Date arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_STAMP_FORMAT = "yyyyMMdd"
DISPLAY_DATE_FORMAT = "MM/dd/yyyy"

# Picklists are refreshed five days a week, Tuesday through Saturday.
_REFERENCE_TUESDAY = date(1970, 1, 6)
_RUN_DAYS_PER_WEEK = 5


def format_date_stamp(day: date) -> str:
    """Format a date as the ``yyyyMMdd`` stamp used by the history and snapshots."""
    return f"{day:%Y%m%d}"


def parse_stamp(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` stamp; return null unless it is a valid date of exactly eight digits."""
    digits = F.regexp_substr(text, F.lit(r"\A(?!0000)[0-9]{8}\z"))
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def age_in_days(start_date: Column | str, run_date: date) -> Column:
    """Return calendar days from ``start_date`` to ``run_date``; negative if the start is later."""
    return F.datediff(F.lit(run_date), F.to_date(start_date))


def whole_years(days: Column) -> Column:
    """Convert days to 365-day years, rounding down, so -1 day becomes -1 year."""
    return F.floor(days / 365).cast("int")


def time_bucket_start(timestamp: str, minutes: int) -> Column:
    """Round a ``timestamp_ntz`` down to the start of its ``minutes``-long bucket within the day.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    offset = F.expr(
        f"(hour({timestamp}) * 60 + minute({timestamp})) div {minutes} * {minutes}"
    )
    return F.timestamp_add("MINUTE", offset, F.to_date(timestamp).cast("timestamp_ntz"))


def get_run_days(start_date: date, end_date: date) -> list[date]:
    """Return the run days from ``start_date`` to ``end_date``, inclusive."""
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    return [
        day for day in days if (day - _REFERENCE_TUESDAY).days % 7 < _RUN_DAYS_PER_WEEK
    ]


def run_days_through(day: Column | str) -> Column:
    """Return a cumulative run-day count; subtract two values to count run days between dates."""
    days = F.datediff(day, F.lit(_REFERENCE_TUESDAY))
    run_days_this_week = F.least(F.pmod(days, F.lit(7)) + 1, F.lit(_RUN_DAYS_PER_WEEK))
    return F.floor(days / 7) * _RUN_DAYS_PER_WEEK + run_days_this_week


def next_run_day(day: Column) -> Column:
    """Return the first run day on or after ``day``."""
    is_run_day = (
        F.pmod(F.datediff(day, F.lit(_REFERENCE_TUESDAY)), F.lit(7))
        < _RUN_DAYS_PER_WEEK
    )
    return F.when(is_run_day, day).otherwise(F.next_day(day, "Tuesday"))
