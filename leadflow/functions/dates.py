"""Strict parsing of the funnel's ``M/d/yyyy`` date texts.

A text is a valid date when it is month/day/four-digit year, with month
and day of one or two digits, naming a real calendar date, and nothing
else around it (no spaces, no other separators).  Anything else parses to
null, so a job can keep or quarantine the row instead of failing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "M/d/yyyy"
# Shape of a valid date text; the parser then rejects impossible dates.
DATE_TEXT_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def is_valid_date_text(text: Column) -> Column:
    """True when ``text`` is a valid date text, false otherwise (also for null)."""
    return F.coalesce(
        text.rlike(DATE_TEXT_REGEX) & F.try_to_date(text, DATE_PATTERN).isNotNull(),
        F.lit(False),
    )


def parse_date_text(text: Column) -> Column:
    """The date a valid text names; null for null or invalid text."""
    return F.when(
        text.rlike(DATE_TEXT_REGEX), F.try_to_date(text, DATE_PATTERN)
    )


def is_rejected_date_text(text: Column) -> Column:
    """True for a non-null text that is not a valid date (a row to quarantine)."""
    return text.isNotNull() & ~is_valid_date_text(text)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
