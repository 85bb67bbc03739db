"""Strict parsers for feed text, built from native Spark expressions.

Every parser trims spaces, treats an empty result as NULL and returns NULL for
text it does not accept, so no row ever raises.  The warehouse profile turns a
NULL result on non-blank text into a rejected line (see ``operators.warehouse``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, then digits.
_INTEGER = r"^[+-]?[0-9]+$"
# Plain decimal text: optional sign, digits, optional fraction.
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing remains."""
    t = F.trim(_col(c))
    return F.when(F.length(t) > 0, t)


def day_first_date(c: Column | str, sep: str = "-") -> Column:
    """Parse ``D<sep>M<sep>YYYY`` text naming a real calendar date.

    Day and month take one or two digits, the year four (year 0000 does not
    exist).  Anything else, and impossible dates such as 31-02 or 29-02 of a
    common year, give NULL.  The shape is checked first because the date
    pattern alone would also accept longer digit runs.
    """
    t = blank_to_null(c)
    s = re.escape(sep)
    shape = rf"^[0-9]{{1,2}}{s}[0-9]{{1,2}}{s}[0-9]{{4}}$"
    return F.when(
        t.rlike(shape) & ~t.endswith(f"{sep}0000"),
        F.try_to_date(t, f"d{sep}M{sep}yyyy"),
    )


def integer_text(c: Column | str, type_name: str = "int") -> Column:
    """Integer text cast to ``type_name``; NULL when it is not one or overflows."""
    t = blank_to_null(c)
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))


def decimal_text(c: Column | str) -> Column:
    """Plain decimal text as a double; NULL for anything else."""
    t = blank_to_null(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only spaces."""
    return blank_to_null(c).isNull()
