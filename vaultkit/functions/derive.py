"""Derived keys and sizes computed with native expressions.

Date and hour keys are cut from raw text without parsing it: zone offsets are
ignored and invalid dates pass through, as the loaders downstream expect.
Where a cut finds nothing to convert the result is NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` text: the part before the first space with every '-' removed."""
    return F.replace(F.split_part(_text(c), F.lit(" "), F.lit(1)), F.lit("-"), F.lit(""))


def hour_key(c: str | Column) -> Column:
    """Hour times 10000 as INT: the second space-separated part, before its first ':'.

    NULL when there is no second part or it is not a whole number.
    """
    hour_text = F.split_part(F.split_part(_text(c), F.lit(" "), F.lit(2)), F.lit(":"), F.lit(1))
    return F.try_multiply(hour_text.try_cast("int"), F.lit(10000)).cast("int")


def _scaled(c: str | Column, divisor: float) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("double") / F.lit(float(divisor))).cast("float")


def bytes_to_kb(c: str | Column) -> Column:
    """Bytes / 1024 in double precision, rounded to FLOAT."""
    return _scaled(c, 1024.0)


def bytes_to_mb(c: str | Column) -> Column:
    """Bytes / 1024^2 in double precision, rounded to FLOAT."""
    return _scaled(c, 1024.0**2)


def bytes_to_gb(c: str | Column) -> Column:
    """Bytes / 1024^3 in double precision, rounded to FLOAT."""
    return _scaled(c, 1024.0**3)


# Transformations a promotion may apply to a column, by name. The first name is
# the one the enterprise layer has always allowed; the others are its siblings.
TRANSFORMATIONS = {
    "transformBytesToKBytes": bytes_to_kb,
    "transformBytesToMBytes": bytes_to_mb,
    "transformBytesToGBytes": bytes_to_gb,
    "transformDateKey": date_key,
    "transformHourKey": hour_key,
}


def check_transformations(pairs) -> list[tuple[str, str]]:
    """Validate ``(column, transformation name)`` pairs; unknown names raise."""
    checked = []
    for pair in pairs:
        column, name = pair
        if name not in TRANSFORMATIONS:
            raise ValueError(f"transformation {name!r} is not allowed; allowed: {sorted(TRANSFORMATIONS)}")
        checked.append((column, name))
    return checked
