"""Column expressions and catalog functions used by the jobs."""

from strata.functions.dates import (
    parse_utc_timestamp,
    utc_date,
    utc_month_text,
    utc_wall_clock,
    utc_year,
)
from strata.functions.text import email_domain, full_name, standard_email, trim_to_null

__all__ = [
    "email_domain",
    "full_name",
    "parse_utc_timestamp",
    "standard_email",
    "trim_to_null",
    "utc_date",
    "utc_month_text",
    "utc_wall_clock",
    "utc_year",
]
