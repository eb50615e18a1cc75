"""Money rounding and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(col: Column | str) -> Column:
    """Round a double to cents, halves to even on its exact binary value.

    ``format_number`` rounds the exact binary value half-to-even (so 2.675,
    stored as 2.67499…, gives 2.67), unlike ``round``/``bround``, which round
    the shortest decimal spelling. The grouping commas are removed before the
    value is read back as a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.format_number(c, 2), ",", "").cast("double")


def cost_label(col: Column | str) -> Column:
    """'' for NULL, 'free tier' for 0, else '~$1,234.50/mo'."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit(""))
        .when(c == 0, F.lit("free tier"))
        .otherwise(F.concat(F.lit("~$"), F.format_number(c, 2), F.lit("/mo")))
    )
