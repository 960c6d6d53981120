"""Text-field rules for the raw, all-text complaint inputs.

Every input field arrives as text exactly as read from the uploaded CSV files.
These expressions decide, in one place, when a field counts as present and when
it holds a whole number, so that every report applies the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _sign_and_digits(t: Column) -> Column:
    """Cheap guard for ``try_cast``: first char a digit or sign, last char a digit.

    ``try_cast`` to int already rejects everything but an optional sign and
    ASCII digits once it has stripped surrounding white space; this guard
    rejects that white space (and any other leading or trailing character),
    so together they accept exactly a sign and digits, without a regular
    expression per row.
    """
    first = F.substring(t, 1, 1)
    last = F.substring(t, -1, 1)
    return (first.between("0", "9") | first.isin("+", "-")) & last.between("0", "9")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when the field is neither NULL nor empty after trimming spaces."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def present_text(c: str | Column) -> Column:
    """The exact text (never trimmed or case-folded), NULL when not present."""
    c = _col(c)
    return F.when(is_present(c), c)


def whole_number(c: str | Column) -> Column:
    """The field as a 32-bit int when, trimmed of spaces, it is a sign and digits.

    Anything else - decimals, thousands separators, words, values outside the
    32-bit range - gives NULL.
    """
    trimmed = F.trim(_col(c))
    return F.when(_sign_and_digits(trimmed), trimmed.try_cast("int"))


def strict_whole_number(c: str | Column) -> Column:
    """Like :func:`whole_number` but without trimming: ``' 2'`` is not a number."""
    c = _col(c)
    return F.when(_sign_and_digits(c), c.try_cast("int"))


def product_key(c: str | Column = "product") -> Column:
    """Case-folded product used by the feature report: lower-cased, untrimmed."""
    return F.lower(_col(c))


def folded_text(c: str | Column) -> Column:
    """Lower-cased without surrounding white space: how texts are compared across spellings."""
    return F.lower(F.btrim(_col(c), F.lit(" \t\n\x0b\f\r")))
