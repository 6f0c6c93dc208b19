"""Strict calendar-date parsing of the application date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: four-digit year, two-digit month, two-digit day, joined by '-'.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text (surrounding blanks removed) into a date.

    Text of any other shape, or naming a day that does not exist (30 February,
    month 13), gives null. Null input gives null; use :func:`is_bad_date` to tell
    the two apart.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_bad_date(col: Column | str) -> Column:
    """True when non-null text does not parse as a real ISO date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & strict_iso_date(c).isNull()
