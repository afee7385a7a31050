"""Date and time expressions that do not depend on the session time zone.

Source text carries wall-clock times in UTC.  Parsing appends an explicit ``Z`` so the
resulting instant is the same whatever ``spark.sql.session.timeZone`` says, and calendar
fields are read from the UTC wall clock of an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date text forms: date only (midnight), date and time separated by a space,
# and ISO date and time separated by T with an optional trailing Z.  Month-first dates count
# only where a caller asks for them.
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
DATE_SPACE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_MONTH_FIRST = r"^(\d{2})/(\d{2})/(\d{4})\z"
DATE_T_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?\z"


def _normalised_text(text: Column, month_first: bool) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` for an accepted form, NULL for anything else."""
    return (
        F.when(F.lit(month_first) & text.rlike(DATE_MONTH_FIRST), F.regexp_replace(text, DATE_MONTH_FIRST, "$3-$1-$2 00:00:00"))
        .when(text.rlike(DATE_ONLY), F.concat(text, F.lit(" 00:00:00")))
        .when(text.rlike(DATE_SPACE_TIME), text)
        .when(
            text.rlike(DATE_T_TIME),
            F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " "),
        )
    )


def parse_utc_timestamp(text: Column | str, strict: bool = False, month_first: bool = False) -> Column:
    """Parse order-date text as a UTC instant.

    Unknown forms (month-first dates, empty text, ``N/A``) and impossible calendar dates
    give NULL; with ``strict=True`` non-NULL text that does not parse raises an error
    instead.  With ``month_first=True`` text like ``12/31/2024`` is a date too.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The text has one known form here, which a cast reads several times faster than a pattern does.
    parsed = F.concat(_normalised_text(text, month_first), F.lit("Z")).try_cast("timestamp")
    if strict:
        return F.when(
            text.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable date: "), text)),
        ).otherwise(parsed)
    return parsed


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month_text(ts: Column | str) -> Column:
    """Calendar month of an instant in UTC, as ``yyyy-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, counted in days and so without any time zone's rules."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
