"""Period and fiscal-year expressions.

Periods are strings ``YYYY_MM``; they sort chronologically as strings.
The fiscal year runs April to March and is written ``2022-2023`` on the
panel and ``2022-23`` on the expense ledger.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid period: four digits, an underscore, a month 01-12.  Nothing else.
PERIOD_PATTERN = r"^[0-9]{4}_(0[1-9]|1[0-2])\z"

# Months of the monsoon season (June to September).
MONSOON_MONTHS = (6, 7, 8, 9)

# English month names in calendar order; the first three letters are the abbreviation.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_period(c) -> Column:
    """True when the value is exactly ``YYYY_MM`` with month 01-12; false for null."""
    return F.coalesce(_col(c).rlike(PERIOD_PATTERN), F.lit(False))


def period_year(c) -> Column:
    """Year of a ``YYYY_MM`` period; null for a malformed one."""
    return F.when(is_valid_period(c), F.substring(_col(c), 1, 4).try_cast("int"))


def period_month(c) -> Column:
    """Month of a ``YYYY_MM`` period; null for a malformed one."""
    return F.when(is_valid_period(c), F.substring(_col(c), 6, 2).try_cast("int"))


def fiscal_start_year(c, start_month: int = 4) -> Column:
    y, m = period_year(c), period_month(c)
    return F.when(m >= start_month, y).otherwise(y - 1)


def fiscal_year(c, start_month: int = 4) -> Column:
    """``2022_07`` and ``2023_02`` both give ``2022-2023``."""
    s = fiscal_start_year(c, start_month)
    return F.concat(s.cast("string"), F.lit("-"), (s + 1).cast("string"))


def is_monsoon(c) -> Column:
    return period_month(c).isin(*MONSOON_MONTHS)


def short_fiscal_year(c) -> Column:
    """Normalise ``2019-2020`` or ``2019-20`` to ``2019-20``; other shapes become null."""
    s = F.trim(_col(c))
    long_form = F.regexp_extract(s, r"^([0-9]{4})-[0-9]{2}([0-9]{2})$", 1)
    long_tail = F.regexp_extract(s, r"^[0-9]{4}-[0-9]{2}([0-9]{2})$", 1)
    short_ok = s.rlike(r"^[0-9]{4}-[0-9]{2}$")
    return (
        F.when(short_ok, s)
        .when(long_form != "", F.concat(long_form, F.lit("-"), long_tail))
        .otherwise(F.lit(None).cast("string"))
    )


def month_number(c) -> Column:
    """1-12 from an English month name or its first three letters, case and outer space ignored."""
    s = F.lower(strip_spaces(_col(c)))
    out = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(MONTH_NAMES, start=1))):
        out = F.when((s == name) | (s == name[:3]), F.lit(i)).otherwise(out)
    return out


def strip_spaces(c) -> Column:
    """Trim outer white space, including the no-break space U+00A0."""
    return F.regexp_replace(_col(c), r"^[\s\u00A0]+|[\s\u00A0]+$", "")
