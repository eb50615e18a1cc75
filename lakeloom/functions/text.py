"""Text cleaning and safe parsing as native Column expressions.

Feeds deliver every value as text. These helpers turn text into typed values
with explicit, dialect-independent rules: each parser first checks the text
against a regular expression and only then casts, so Spark's own lenient casts
(which accept ``1.5d``, ``1f`` or trailing zones) never decide what is valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional blanks, optional sign, decimal digits, optional blanks.
_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
# Decimal text: sign, fraction, exponent, or infinity; surrounding blanks ignored.
_DECIMAL = r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$"
# Zone-less ISO timestamp with a 'T' separator and an optional fraction.
_LOCAL_TS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,9})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_unicode(col: Column | str) -> Column:
    """Remove every Unicode white-space character at both ends (tabs, NBSP, ideographic space…)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def normalize_upper(col: Column | str) -> Column:
    """``UPPER(TRIM(x))`` with a trim that removes all Unicode white space."""
    return F.upper(strip_unicode(col))


def integer_or_null(col: Column | str) -> Column:
    """Integer text within the signed 64-bit range → bigint; anything else → NULL."""
    c = _c(col)
    digits = F.regexp_extract(c, _INTEGER, 1)
    return F.when(c.rlike(_INTEGER), digits.try_cast("bigint"))


def integer_or_zero(col: Column | str) -> Column:
    """As :func:`integer_or_null`, but unreadable text (and NULL) gives 0."""
    return F.coalesce(integer_or_null(col), F.lit(0).cast("bigint"))


def is_integer_text(col: Column | str) -> Column:
    return F.coalesce(integer_or_null(col).isNotNull(), F.lit(False))


def decimal_or_null(col: Column | str) -> Column:
    """Decimal text (sign, fraction, exponent, infinity) → double; anything else → NULL."""
    c = _c(col)
    text = F.regexp_extract(c, _DECIMAL, 1)
    return F.when(c.rlike(_DECIMAL), text.try_cast("double"))


def decimal_or_zero(col: Column | str) -> Column:
    return F.coalesce(decimal_or_null(col), F.lit(0.0))


def empty_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(""))


def local_timestamp_or_null(col: Column | str) -> Column:
    """``yyyy-M-d'T'H:m:s[.fraction]`` without zone, read as UTC; anything else → NULL."""
    c = _c(col)
    return F.when(c.rlike(_LOCAL_TS), F.try_to_timestamp(c, F.lit("yyyy-M-d'T'H:m:s[.SSSSSSSSS]")))


def instant(col: Column | str) -> Column:
    """ISO-8601 text with an offset (``…+00:00``) → timestamp instant; unreadable → NULL."""
    return _c(col).try_cast("timestamp")


def date_or_null(col: Column | str, *patterns: tuple[str, str]) -> Column:
    """First of ``(regex, datetime pattern)`` pairs that matches and parses → date, else NULL."""
    c = _c(col)
    out = None
    for regex, pattern in patterns:
        parsed = F.when(c.rlike(regex), F.try_to_date(c, pattern))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")
US_DATE = (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy")
US_DATE_LOOSE = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy")


def strict_date(col: Column | str, pattern: tuple[str, str], what: str) -> Column:
    """Date parse that fails the job on malformed non-NULL text (NULL stays NULL).

    The check runs inside the executors as part of the projection, so it costs
    no extra pass; the first malformed value aborts the write that uses it.
    """
    c = _c(col)
    parsed = date_or_null(c, pattern)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"malformed {what}: "), c))
    ).otherwise(parsed)
