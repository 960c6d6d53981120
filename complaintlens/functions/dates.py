"""Month parsing and labelling.

Complaint dates arrive as ``M/d/yy`` text and customer months as ``M/yy``.  Only
the month matters, so both become a ``DateType`` holding the first day of the
month.  Two-digit years follow a fixed century rule: 00-69 are 2000-2069 and
70-99 are 1970-1999; four-digit years stand; other lengths are invalid.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from complaintlens.functions.text import whole_number

_MICROS_PER_DAY = 86_400_000_000


def _digit_count(trimmed: Column) -> Column:
    """Digits in a signed whole-number token (its length without the sign)."""
    signed = F.substring(trimmed, 1, 1).isin("+", "-")
    return F.length(trimmed) - F.when(signed, 1).otherwise(0)


def with_month(
    df,
    text_col: str,
    out: str,
    min_tokens: int,
    month_at: int,
    year_at: int,
):
    """Add column ``out``: the month parsed from ``text_col`` split on ``/``.

    At least ``min_tokens`` tokens are needed and further ones are ignored.
    Computed in stages (tokens, numbers, year, month) so that each token is trimmed, matched and cast
    once per row and the projections stay small enough for whole-stage code
    generation.
    """
    tmp = [f"__{out}_{k}" for k in ("parts", "mt", "yt", "m", "y", "yl", "year")]
    parts, mt, yt, m, y, yl, year = (F.col(t) for t in tmp)
    staged = (
        df.withColumn(tmp[0], F.split(F.col(text_col), "/"))
        .withColumn(tmp[1], F.trim(F.get(parts, month_at)))
        .withColumn(tmp[2], F.trim(F.get(parts, year_at)))
        .withColumn(tmp[3], whole_number(mt))
        .withColumn(tmp[4], whole_number(yt))
        .withColumn(tmp[5], _digit_count(yt))
        .withColumn(
            tmp[6],
            F.when(yl <= 2, y + F.when(y < 70, F.lit(2000)).otherwise(F.lit(1900))).when(yl == 4, y),
        )
    )
    ok = (F.size(parts) >= min_tokens) & m.between(1, 12) & (year >= 1)
    month = F.when(ok, F.make_date(year, m, F.lit(1)))
    # The month leaves the stages through a one-row generator.  Filters on it
    # (every report filters on a valid month) then stay above the stages:
    # pushed below them, the optimizer would inline every stage into the
    # filter condition, repeating each token parse many times per row.
    return staged.select("*", F.explode(F.array(month)).alias(out)).drop(*tmp)


def month_label(c: str | Column = "month") -> Column:
    """``M/yy`` label of a month date, without a leading zero (``1/13``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "M/yy")


def month_index(c: str | Column = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c) - 1


def month_end_plus(month: Column, days: int) -> Column:
    """Timestamp of 00:00 UTC, ``days`` days after the first day of the next month."""
    day = F.unix_date(F.add_months(month, 1)) + F.lit(days)
    return F.timestamp_micros(day.cast("bigint") * F.lit(_MICROS_PER_DAY))


def unix_day(ts: str | Column) -> Column:
    """Whole days since 1970-01-01 UTC of a timestamp, rounded down.

    Independent of the session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("bigint")


_ARG_WHOLE = re.compile(r"^[+-]?([0-9]+)$")


def parse_month_argument(text: str) -> _dt.date:
    """Parse a user-typed ``M/yy`` month into the first day of that month.

    The argument is trimmed; the month must be 1-12 and the year follows the
    century rule.  Raises ``ValueError`` for anything else.
    """
    if text is None:
        raise ValueError("month is required, as M/yy")
    parts = text.strip().split("/")
    if len(parts) < 2:
        raise ValueError(f"month {text!r} is not M/yy")
    m_match = _ARG_WHOLE.match(parts[0].strip(" "))
    y_match = _ARG_WHOLE.match(parts[1].strip(" "))
    if not m_match or not y_match:
        raise ValueError(f"month {text!r} is not M/yy")
    month = int(parts[0].strip(" "))
    year = int(parts[1].strip(" "))
    n = len(y_match.group(1))
    if n <= 2:
        year += 2000 if year < 70 else 1900
    elif n != 4:
        raise ValueError(f"month {text!r} has a year of {n} digits")
    if not 1 <= month <= 12 or year < 1:
        raise ValueError(f"month {text!r} is out of range")
    return _dt.date(year, month, 1)
