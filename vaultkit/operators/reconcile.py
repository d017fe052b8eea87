"""Finding the rows at which a copy of a table differs from its source, without comparing equal parts row by row.

Keys are hashed onto a line that is cut into ranges. Per range, both tables are
reduced to a row count and sums of row digests, which don't depend on the order
of rows. Only ranges whose sums differ are cut further, and only the rows of the
smallest differing ranges are compared. A correct copy costs one scan of each
table and the exchange of a few thousand sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from vaultkit.functions.hashing import attribute_text
from vaultkit.session import fixed

#: Bits of the key's hash that number the ranges of each level.
LEVELS = (12, 24)
#: Whole fractions, so that nested times that differ by a microsecond differ as text.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _plain(name: str, kind: DataType) -> Column:
    return F.to_json(F.col(name), EXACT_TIMES) if isinstance(kind, (StructType, ArrayType, MapType)) else F.col(name)


def row_text(df: DataFrame) -> Column:
    """A text of all columns that no two different rows share."""
    return attribute_text([_plain(f"`{f.name}`", f.dataType) for f in sorted(df.schema.fields, key=lambda f: f.name)])


def _sums(rows: DataFrame, bits: int, side: str) -> DataFrame:
    """Per range of keys: the count and two sums of 31 digest bits each, which no real table overflows."""
    part = lambda shift: F.sum(F.shiftrightunsigned("_digest", shift).bitwiseAND(F.lit(0x7FFFFFFF)))
    return rows.groupBy(F.shiftrightunsigned("_place", 64 - bits).alias("_range")).agg(
        F.struct(F.count("*").alias("n"), part(0).alias("low"), part(31).alias("high")).alias(side))


def differences(source: DataFrame, copy: DataFrame, keys: Sequence[str], levels: Sequence[int] = LEVELS) -> DataFrame:
    """One row per key at which the copy differs, with the ``Difference``.

    ``missing``: the copy lacks the key, or has fewer of its equal rows;
    ``extra``: only the copy has it; ``changed``: both have it, with rows that
    the other side lacks; ``doubled``: the copy only has more of its rows.
    All columns are compared exactly, nested ones too, NULL equal to NULL; both
    tables must have the same ones. Keys may be NULL.
    """
    if dict(source.dtypes) != dict(copy.dtypes):
        raise ValueError("source and copy must have the same columns")

    def placed(df: DataFrame) -> DataFrame:
        # A hash of text, since hashes of columns pass over NULLs.
        return df.select(*keys, F.xxhash64(attribute_text(list(keys))).alias("_place"), F.xxhash64(row_text(df)).alias("_digest"), row_text(df).alias("_text"))

    left, right = placed(source), placed(copy)
    for bits in levels:
        differing = fixed(_sums(left, bits, "source").join(_sums(right, bits, "copy"), "_range", "full").where(
            ~F.col("source").eqNullSafe(F.col("copy"))).select("_range"))
        within = F.broadcast(differing) if bits <= 16 else differing
        left, right = (side.join(within, F.shiftrightunsigned("_place", 64 - bits) == within["_range"], "left_semi") for side in (left, right))
        if differing.isEmpty():
            break
    own = lambda side, s, c: side.select(*keys, F.md5("_text").alias("_digest"), F.lit(s).alias("s"), F.lit(c).alias("c"))
    rows = own(left, 1, 0).unionByName(own(right, 0, 1)).groupBy(*keys, "_digest").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    found = rows.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.max((F.col("s") == 0) | (F.col("c") == 0)).alias("apart"),
                                    F.max(F.col("s") > F.col("c")).alias("fewer"), F.max(F.col("s") != F.col("c")).alias("uneven"))
    kind = F.when(F.col("c") == 0, "missing").when(F.col("s") == 0, "extra").when(F.col("apart"), "changed").when(
        F.col("fewer"), "missing").when(F.col("uneven"), "doubled")
    return found.select(*keys, kind.alias("Difference")).where("Difference is not null")
