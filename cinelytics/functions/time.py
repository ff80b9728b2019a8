"""Column expressions that turn epoch seconds into calendar values.

All of them are independent of the session time zone: calendar fields are
taken from a ``TIMESTAMP_NTZ`` wall-clock value computed from the epoch, and a
named zone is applied explicitly with the three-argument ``convert_timezone``.
That keeps year buckets and printed dates stable whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Date text of the activity report, e.g. 'Sun Nov 26 10:10:09 PST 2017'.
REPORT_DATE_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unix_epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_time(epoch_s: Column | str) -> Column:
    """Wall-clock time in UTC of an epoch, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(epoch_s), _unix_epoch_ntz())


def wall_time(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time of an epoch in the named zone, as TIMESTAMP_NTZ.

    Daylight saving is applied for the instant itself, so the repeated hour in
    autumn maps correctly in both of its occurrences.
    """
    utc = utc_wall_time(epoch_s)
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_date(epoch_s: Column | str) -> Column:
    """UTC calendar day of an epoch, from integer arithmetic only."""
    return F.date_from_unix_date(F.floor(_col(epoch_s) / SECONDS_PER_DAY).cast("int"))


def local_date(epoch_s: Column | str, tz: str = "UTC") -> Column:
    if tz.upper() == "UTC":
        return utc_date(epoch_s)
    return F.to_date(wall_time(epoch_s, tz))


def year_of(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """Calendar year of an epoch in the named zone, as INT."""
    return F.year(local_date(epoch_s, tz)).cast("int")


def month_of(epoch_s: Column | str, tz: str = "UTC") -> Column:
    return F.month(local_date(epoch_s, tz)).cast("int")


def instant(epoch_s: Column | str) -> Column:
    """The epoch as a TIMESTAMP instant (for event-time windows and text output)."""
    return F.timestamp_seconds(_col(epoch_s))


def report_date_text(epoch_s: Column | str, tz: str) -> Column:
    """Date text such as 'Sun Nov 26 10:10:09 PST 2017' in the named zone.

    ``date_format`` prints the session's zone, so the text is rendered with the
    CSV writer's per-call ``timeZone`` option instead.
    """
    return F.to_csv(
        F.struct(instant(epoch_s)),
        {"timestampFormat": REPORT_DATE_PATTERN, "timeZone": tz},
    )


def delay_seconds(received_at: Column | str, epoch_s: Column | str) -> Column:
    """Seconds from the rating instant to its arrival (negative if it came early)."""
    return F.unix_seconds(_col(received_at)) - _col(epoch_s)
