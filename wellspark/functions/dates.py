"""Date column functions: month ends and vintage years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Leading year/month/day with slashes; month and day of one or two digits.
_LEADING_DATE = r"^(\d{4}/\d{1,2}/\d{1,2})"


def month_end(col: Column | str) -> Column:
    """Last day of the month of a date or timestamp.

    Timestamps are truncated to their date first, so a stamp at midnight on the
    1st stays in the month it opens.
    """
    return F.last_day(F.to_date(F.col(col) if isinstance(col, str) else col))


def vintage_year(first_prod: Column | str, data_type=None) -> Column:
    """Year of first production as four-digit text.

    Text is read as year/month/day with slashes; anything after a valid date is
    ignored; dashes, words, empty text and impossible dates give null. Date
    input is formatted directly.
    """
    col = F.col(first_prod) if isinstance(first_prod, str) else first_prod
    if isinstance(data_type, DateType):
        return F.date_format(col, "yyyy")
    lead = F.regexp_extract(col, _LEADING_DATE, 1)
    parsed = F.try_to_date(F.when(lead != "", lead), "yyyy/M/d")
    return F.date_format(parsed, "yyyy")
