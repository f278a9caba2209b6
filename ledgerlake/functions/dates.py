"""Date expressions: strict text dates, look-back periods and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates are year-month-day with a four-digit year and one- or two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Look-back periods and their length in calendar days; anything else means 365.
PERIOD_DAYS = {
    "1d": 1, "5d": 5, "1mo": 30, "3mo": 90, "6mo": 180,
    "1y": 365, "2y": 730, "5y": 1825, "10y": 3650, "max": 36500,
}
DEFAULT_PERIOD_DAYS = 365

SECONDS_PER_DAY = 86400


def parse_ymd(text: Column) -> Column:
    """A real calendar date written yyyy-M-d with nothing around it, else NULL."""
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def bad_date(text: Column) -> Column:
    """True when a date text is present but unreadable, the empty string included."""
    return text.isNotNull() & parse_ymd(text).isNull()


def period_days(period: Column) -> Column:
    lookup = F.create_map(*[x for k, v in PERIOD_DAYS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, period), F.lit(DEFAULT_PERIOD_DAYS))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def micros_after_day_start(ts: Column, day: Column) -> Column:
    """Microseconds from the UTC start of ``day`` to the instant ``ts``."""
    return F.unix_micros(ts) - F.unix_date(day).cast("long") * (SECONDS_PER_DAY * 1_000_000)


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text 'yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00'; '' when NULL.

    Built from epoch microseconds so it does not depend on the session time zone.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("long")
    in_day = micros - day * F.lit(86_400_000_000)
    secs = F.floor(in_day / 1_000_000).cast("long")
    frac = in_day - secs * 1_000_000
    hms = F.format_string(
        "%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    frac_text = F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))
    text = F.concat(date_text, F.lit("T"), hms, frac_text, F.lit("+00:00"))
    return F.coalesce(text, F.lit(""))
