"""Text measures and message formatting.

Widths are measured the way fixed- and variable-width text columns behave in the
registry: trailing blanks are insignificant, every other character (leading and inner
blanks included) counts, and length is in Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How a missing value is written in message lines.
NULL_TEXT = "<NULL>"


def trimmed_length(col: Column | str) -> Column:
    """Length in code points after removing trailing blanks; null stays null."""
    return F.char_length(F.rtrim(F.col(col) if isinstance(col, str) else col))


def null_marked(col: Column | str) -> Column:
    """The value as text, or ``<NULL>`` when it is missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def salary_text(col: Column | str) -> Column:
    """A salary as plain decimal text: whole amounts without cents ('12000'), other
    amounts with two decimals ('7500.30'); never grouped or in exponent form."""
    c = F.col(col) if isinstance(col, str) else col
    whole = c == F.floor(c)
    return F.when(whole, F.floor(c).cast("decimal(38,0)").cast("string")).otherwise(
        c.cast("decimal(38,2)").cast("string")
    )


def message(*parts: Column | str) -> Column:
    """Concatenate literal text (``str``) and values (``Column``); null values are
    written as ``<NULL>`` so a line is never lost to a null."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit(NULL_TEXT))
            for p in parts]
    return F.concat(*cols)
