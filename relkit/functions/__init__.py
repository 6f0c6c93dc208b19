"""Column expressions shared by the registry jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from relkit.functions.dates import strict_iso_date
from relkit.functions.numeric import mean_as_double, single_precision
from relkit.functions.text import (
    NULL_TEXT,
    message,
    null_marked,
    salary_text,
    trimmed_length,
)

__all__ = [
    "NULL_TEXT",
    "message",
    "mean_as_double",
    "null_marked",
    "salary_text",
    "single_precision",
    "strict_iso_date",
    "trimmed_length",
]
