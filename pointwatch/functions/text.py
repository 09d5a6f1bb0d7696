"""Column expressions that normalise keys and parse the feeds' date text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts of the feeds, tried in this order.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")

_FIELD_PATTERNS = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}"}


def format_regex(fmt: str) -> str:
    """A regex that matches text of exactly the shape of a yyyy / MM / dd date pattern."""
    out, i = [], 0
    while i < len(fmt):
        for field, rx in _FIELD_PATTERNS.items():
            if fmt.startswith(field, i):
                out.append(rx)
                i += len(field)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


def clean_key(col: Column | str) -> Column:
    """Trim, upper-case, and turn a blank value into null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.upper(F.trim(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def parse_offence_date(col: Column | str, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """Read date text as exactly the first matching format (yyyy-MM-dd, else MM/dd/yyyy), else null.

    Text must have the exact shape of a format before it is parsed, and
    impossible calendar dates (such as 2024-02-30) give null rather than an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    parsed = [F.when(t.rlike(format_regex(fmt)), F.try_to_date(t, fmt)) for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]
