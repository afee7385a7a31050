"""Text expressions for customer and product attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Second piece of the address when split at every ``@``.

    ``a@b@c`` gives ``b``, ``a@`` gives the empty string, text without ``@`` and NULL give
    NULL.  Case and spaces are kept.
    """
    return F.get(F.split(_col(email), "@"), 1)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def trim_white(text: Column | str) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def trim_to_null(text: Column | str) -> Column:
    """Trimmed text, with empty text turned into NULL."""
    trimmed = trim_white(text)
    return F.when(trimmed != "", trimmed)


# An email is valid when it holds exactly one @ with non-empty text on both sides.
VALID_EMAIL = r"^[^@]+@[^@]+$"


def standard_email(email: Column | str) -> Column:
    """Trimmed, lower-cased email; NULL unless it is a valid address."""
    cleaned = F.lower(trim_white(email))
    return F.when(cleaned.rlike(VALID_EMAIL), cleaned)


def email_problem(email: Column | str) -> Column:
    """Why an email is invalid after trimming spaces, or NULL when it is valid.

    ``missing`` (NULL or empty), ``no_at``, ``several_at`` or ``empty_part`` (one ``@`` with
    nothing before or after it).  Upper case and padding alone are fine.
    """
    trimmed = F.trim(_col(email))
    ats = F.length(trimmed) - F.length(F.regexp_replace(trimmed, "@", ""))
    return (
        F.when(trimmed.isNull() | (trimmed == ""), F.lit("missing"))
        .when(ats == 0, F.lit("no_at"))
        .when(ats > 1, F.lit("several_at"))
        .when(trimmed.startswith("@") | trimmed.endswith("@"), F.lit("empty_part"))
    )
