"""Links: join two staged frames, resolve name clashes, hash and project.

The join is the only data movement. A broadcast is requested only for a right
side whose row count and size are proven below bounds at run time; above them
the join falls back to a shuffle join that adaptive execution can split for
skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.audit import LOAD_TIME, RECORD_SOURCE
from vaultkit.functions.hashing import hash_key
from vaultkit.operators.staging import drop_duplicate_columns, project

JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "left_outer": "left",
    "right": "right",
    "right_outer": "right",
    "outer": "full",
    "full": "full",
    "full_outer": "full",
    "left_semi": "left_semi",
    "semi": "left_semi",
    "left_anti": "left_anti",
    "anti": "left_anti",
}

DEFAULT_MAX_BROADCAST_ROWS = 500_000
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024

Condition = Sequence[tuple[str, str]] | Column | Callable[[DataFrame, DataFrame], Column]


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True if the frame has at most ``max_rows`` rows of at most ``max_bytes`` in all.

    Size is the rows' JSON text, so wide text columns count in full. One pass
    reads at most ``max_rows + 1`` rows and returns two numbers.
    """
    if not df.columns:
        return df.limit(max_rows + 1).count() <= max_rows
    # Positional names, so repeated column names cannot make the struct ambiguous.
    plain = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in plain.columns])))
    probe = plain.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).first()
    return probe["rows"] <= max_rows and (probe["bytes"] or 0) <= max_bytes


def with_join_strategy(right: DataFrame, broadcast: bool | None, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint the right side of a join.

    True: broadcast it if its size is proven below the bound, else leave the
    choice to Spark. False: never broadcast; use a sort-merge join.
    None: let the planner and adaptive execution decide from statistics.
    """
    if broadcast is None:
        return right
    if broadcast:
        return F.broadcast(right) if fits_broadcast(right, max_rows, max_bytes) else right
    return right.hint("merge")


def join_condition(left: DataFrame, right: DataFrame, on: Condition, null_safe: bool = False) -> Column:
    """Build a join condition from column pairs, a Column, or a function of both sides."""
    if isinstance(on, Column):
        return on
    if callable(on):
        return on(left, right)
    parts = [left[lc].eqNullSafe(right[rc]) if null_safe else left[lc] == right[rc] for lc, rc in on]
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def _outer_with_small_right(left: DataFrame, right: DataFrame, pairs, kind: str, null_safe: bool) -> DataFrame:
    """A right or full outer join whose right side is small, without shuffling the left.

    Matched rows (and, for a full join, unmatched left rows) come from a
    broadcast join; right rows without a partner come from an anti join
    against the left's distinct join keys, which are combined map-side first.
    Spark cannot broadcast the right side of these joins itself, and a
    sort-merge join cannot split a skewed left key for them.
    """
    matched = left.join(F.broadcast(right), join_condition(left, right, pairs, null_safe), "inner" if kind == "right" else "left")
    left_keys = left.select(*[F.col(lc).alias(f"_lk{i}") for i, (lc, _) in enumerate(pairs)]).distinct()
    anti = [right[rc].eqNullSafe(left_keys[f"_lk{i}"]) if null_safe else right[rc] == left_keys[f"_lk{i}"]
            for i, (_, rc) in enumerate(pairs)]
    cond = anti[0]
    for p in anti[1:]:
        cond = cond & p
    lonely = right.join(left_keys, cond, "left_anti")
    padded = lonely.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields],
                           *[right[c] for c in right.columns])
    return matched.union(padded)


def epoch_seconds(column: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    c = F.col(column) if isinstance(column, str) else column
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("long")


def band_join_sides(left: DataFrame, right: DataFrame, left_time: str, right_time: str, width_seconds: int,
                    bucket: str = "_band") -> tuple[DataFrame, DataFrame]:
    """Prepare a band join ``|left_time - right_time| <= width`` as an equi-join on a bucket.

    Times are cut into buckets of ``width`` seconds; each left row is repeated
    for its own bucket and both neighbours, so every pair within the band
    meets in exactly one bucket. Join on the bucket plus any equality keys and
    keep the exact band predicate. Rows with a NULL time never match.
    """
    lb = F.floor(epoch_seconds(left_time) / F.lit(width_seconds))
    rb = F.floor(epoch_seconds(right_time) / F.lit(width_seconds))
    left_b = left.withColumn(bucket, F.explode(F.array(lb - 1, lb, lb + 1)))
    right_b = right.withColumn(bucket, rb)
    return left_b, right_b


def chain_links(base: DataFrame, parents: Sequence[tuple[DataFrame, Sequence[tuple[str, str]]]],
                hash_name: str, parent_keys: Sequence[str], columns: Sequence[str],
                broadcast: bool | None = True, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Link a base frame to several parents with chained inner equi-joins.

    Parent frames should carry role-specific column names (for example one
    airport frame per role). The link key hashes ``parent_keys`` in order.
    """
    out = base
    for frame, pairs in parents:
        out = out.join(with_join_strategy(frame, broadcast, max_broadcast_rows, max_broadcast_bytes),
                       join_condition(out, frame, list(pairs)), "inner")
    resolved = drop_duplicate_columns(out)
    return project(resolved.withColumn(hash_name, hash_key(*parent_keys)), columns)


def build_link(left: DataFrame, right: DataFrame, on: Condition, hash_name: str, parent_keys: Sequence[str],
               columns: Sequence[str], how: str = "inner", null_safe: bool = False,
               broadcast: bool | None = True, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Join two staged frames into a link.

    After the join, repeated column names are resolved left-first (and
    lower-cased), except the audit columns, which take the left value or the
    right one where the left row is missing. The link key hashes the parent
    hash keys in order, skipping a missing side. ``columns`` is the final
    projection (the link key and audit columns included), in the caller's
    spelling. Semi and anti joins keep left columns only.
    """
    kind = JOIN_TYPES.get(how.lower())
    if kind is None:
        raise ValueError(f"unknown join type {how!r}")
    # A prepared Column refers to the original right frame; pairs and functions
    # are applied to a right side whose audit columns are set aside for the merge.
    right_audit = {} if isinstance(on, Column) else {c: f"_right_{c}" for c in (LOAD_TIME, RECORD_SOURCE) if c in right.columns}
    r = right.withColumnsRenamed(right_audit) if right_audit else right
    cond = join_condition(left, r, on, null_safe)
    pairs = None if isinstance(on, Column) or callable(on) else list(on)
    if broadcast and kind in ("right", "full") and pairs and fits_broadcast(r, max_broadcast_rows, max_broadcast_bytes):
        joined = _outer_with_small_right(left, r, pairs, kind, null_safe)
    else:
        joined = left.join(with_join_strategy(r, broadcast, max_broadcast_rows, max_broadcast_bytes), cond, kind)
    if kind not in ("left_semi", "left_anti"):
        merged = {c: F.coalesce(F.col(c), F.col(tmp)) if c in left.columns else F.col(tmp) for c, tmp in right_audit.items()}
        if merged:
            joined = joined.withColumns(merged).drop(*right_audit.values())
    resolved = drop_duplicate_columns(joined)
    linked = resolved.withColumn(hash_name, hash_key(*parent_keys))
    return project(linked, columns)


def semi_anti_split(left: DataFrame, right: DataFrame, left_col: str, right_col: str, side: str = "side",
                    broadcast: bool | None = True, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Label each left row 'semi' if its value exists on the right, else 'anti'.

    One pass over the left side: a left join against the right's distinct
    non-NULL values, so repeated right rows never repeat left rows and NULL
    never matches. Equivalent to the union of a left-semi and a left-anti join.
    """
    marker = "_exists"
    keys = right.select(F.col(right_col).alias("_key")).where(F.col("_key").isNotNull()).distinct().withColumn(marker, F.lit(True))
    joined = left.join(with_join_strategy(keys, broadcast, max_broadcast_rows, max_broadcast_bytes),
                       left[left_col] == keys["_key"], "left")
    return joined.withColumn(side, F.when(F.col(marker), F.lit("semi")).otherwise(F.lit("anti"))).drop("_key", marker)
