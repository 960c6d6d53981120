"""Text rendering of numbers for reports and findings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern for at most two decimals, no trailing zeros, thousands grouped.
_TWO_DECIMALS = "#,##0.##"


def two_decimals_text(c: str | Column) -> Column:
    """At most 2 decimals, rounded half-even on the binary value, no trailing
    zeros or point, ``,`` between thousands: 0.975 gives ``0.97``, -0.001 ``-0``.
    NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", c, F.lit(_TWO_DECIMALS))
