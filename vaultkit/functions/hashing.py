"""Hash keys and attribute texts.

A hash key is the lower-case hex MD5 of the key values printed as text and
joined by ``||``. NULL values are skipped, so an all-NULL key hashes the empty
text and ``('a', NULL)`` hashes like ``(NULL, 'a')``; this keeps keys
compatible with existing warehouses. Values are hashed as given: case and
spaces matter.

Change detection needs an injective encoding instead: ``attribute_text``
writes each value as ``length:value`` and NULL as ``N`` before joining, so no
two different attribute tuples share a text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"
NULL_MARK = "N"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*cols: str | Column, strict: bool = False) -> Column:
    """MD5 of the values as text joined by ``||``, NULLs skipped.

    ``strict=True`` hashes the injective ``attribute_text`` instead, so
    ``('a', NULL)``, ``(NULL, 'a')`` and values containing ``||`` get keys of
    their own; such keys do not match those of the default encoding.
    """
    if not cols:
        raise ValueError("a hash key needs at least one column")
    if strict:
        return F.md5(attribute_text(list(cols)))
    return F.md5(F.concat_ws(SEPARATOR, *[_as_col(c).cast("string") for c in cols]))


def attribute_text(cols: Sequence[str | Column]) -> Column:
    """Injective text of a tuple: ``length:value`` per value, NULL as ``N``."""
    if not cols:
        raise ValueError("attribute text needs at least one column")
    parts = []
    for c in cols:
        s = _as_col(c).cast("string")
        parts.append(F.when(s.isNull(), F.lit(NULL_MARK)).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.concat_ws(SEPARATOR, *parts)


def attribute_hash(cols: Sequence[str | Column]) -> Column:
    """MD5 of ``attribute_text``: a compact, collision-resistant change marker."""
    return F.md5(attribute_text(cols))


def key_text(cols: Sequence[str | Column]) -> Column:
    """A business key as readable text: values joined by ``||``, NULL as ``N``."""
    return F.concat_ws(SEPARATOR, *[F.coalesce(_as_col(c).cast("string"), F.lit(NULL_MARK)) for c in cols])
