"""Number formatting for text briefs, as native column expressions.

``format_number`` rounds half-even on the decimal value and adds thousands
separators; the separators are stripped so figures read like plain
fixed-point numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, digits: int) -> Column:
    """x with ``digits`` decimals, no thousands separators; 'n/a' for NULL."""
    return F.coalesce(F.regexp_replace(F.format_number(x.cast("double"), digits), ",", ""), F.lit("n/a"))


def signed(x: Column, digits: int) -> Column:
    """x with an explicit sign."""
    v = x.cast("double")
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), fixed(v, digits))


def percent(x: Column, digits: int) -> Column:
    """A rate in [0, 1] as a percentage with ``digits`` decimals."""
    return F.concat(fixed(x.cast("double") * 100, digits), F.lit("%"))


def or_unknown(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("unknown"))
