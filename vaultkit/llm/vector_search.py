"""Approximate nearest neighbours by cosine, along shifted space-filling curves.

Unit vectors are projected at random to a few dimensions and numbered along a
Hilbert curve through a shifted grid, once per curve. The grid is so fine that
vectors in a dense group get different numbers too, in an order by nearness. Spark
sorts the numbers of each curve into ranges; a query looks at the vectors around
its own number on every curve. The windows of all curves are merged and ranked by
coarse vectors, and the best are ranked again by the exact cosine of the original
vectors.

Equal vectors are indexed once, however many rows hold them.

Defined results: vectors that are NULL, all zero, of another length than most, or
hold a NULL or a non-finite component take no part, nor do rows without an id;
ties go to the smaller id; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.session import fixed

CURVES = 64
#: Places that a query looks at on each side of its own: one for so many distinct vectors, so that recall holds as tables grow, and at least REACH.
REACH, VECTORS_PER_PLACE = 256, 200
DIMENSIONS, BITS = 16, 16
#: Vectors, on average, whose mean and spread place the grid; and curve entries in one range.
SAMPLE, ENTRIES_PER_RANGE = 20_000, 120_000
#: Candidates that a curve offers each query, and that are ranked exactly, as multiples of the neighbours wanted.
OFFERED, RERANKED = 3, 8


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, not all zero."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors of an Arrow list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hilbert_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (a row of ``bits``-bit coordinates, 16 at most) along the Hilbert curve, as bytes that sort.

    From the coarsest level down, each level's corner is a Gray code; entering a
    corner mirrors and swaps the axes of the levels below it.
    """
    axes = np.ascontiguousarray(cells.T, np.uint16)
    for level in range(bits - 1, 0, -1):
        low = np.uint16((1 << level) - 1)
        for d in range(len(axes)):
            # All ones where the bit is set.
            set_ = -(axes[d] >> level & 1)
            swap = (axes[0] ^ axes[d]) & low & ~set_
            axes[0] ^= set_ & low | swap
            axes[d] ^= swap
    corners = np.concatenate([(axes >> level & 1).astype(np.uint8) for level in range(bits - 1, -1, -1)])
    number = np.packbits(np.bitwise_xor.accumulate(corners, 0), 0)
    return np.ascontiguousarray(number.T).view(f"S{len(number)}").ravel()


def _coarse(vectors: np.ndarray) -> list[bytes]:
    """Unit vectors as a scale and two signed bytes per component, which tell the vectors of a dense group apart."""
    scale = np.abs(vectors).max(1, keepdims=True) / 32767
    return [s.tobytes() + v.tobytes() for s, v in zip(scale.astype("<f4"), np.rint(vectors / scale).astype("<i2"), strict=True)]


def sliding(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[tuple]:
    """Sorted curve entries in overlapping pieces: curve, id, asks, coarse vector, and the places to ask from.

    The windows of those places, ``reach`` entries to each side, lie within the
    piece. No more than about three times the reach is held at once.
    """
    held, size, first = [], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        raw = np.frombuffer(b"".join(batch["coarse"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        coarse = raw[:, 4:].copy().view("<i2").astype(np.float32) * raw[:, :4].copy().view("<f4")
        held.append((*[batch[c].to_numpy(zero_copy_only=False) for c in ("curve", "id", "asks")], coarse))
        size += batch.num_rows
        if size - first >= 2 * reach:
            piece = [np.concatenate(c) for c in zip(*held, strict=True)]
            yield *piece, first, size - reach
            start = max(0, size - 2 * reach)
            held, size, first = [tuple(c[start:].copy() for c in piece)], size - start, size - reach - start
    if held:
        yield *[np.concatenate(c) for c in zip(*held, strict=True)], first, size


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            curves: int = CURVES, reach: int | None = None) -> DataFrame:
    """The ``k`` nearest other rows found for each query row: ``query_id``, ``rank``, ``id_col`` and ``score``."""
    width = vectors.where(F.col(vector_col).isNotNull()).select(F.size(vector_col).alias("n")).groupBy("n").count().orderBy(F.desc("count"), "n").first()
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)) & (F.size(vector_col) == (width["n"] if width else 0))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    # A text of the vector serves as the key of equal ones; -0.0 and 0.0 are equal.
    keyed = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0).cast(vectors.schema[vector_col].dataType.elementType))).select(
        "id", "asks", "vector", F.xxhash64("vector").alias("key_a"), F.hash("vector").alias("key_b"))
    keys = ["key_a", "key_b"]
    by_id = Window.partitionBy(*keys).orderBy("id")
    # Any neighbour list holds at most the k + 1 smallest ids of equal vectors.
    first_ids = fixed(keyed.select(*keys, "id").distinct().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).drop("n"))
    distinct = fixed(keyed.groupBy(*keys).agg(F.min("id").alias("id"), F.max("asks").alias("asks"), F.first("vector").alias("vector")))
    total = distinct.count()
    reach = reach or max(REACH, -(-total // VECTORS_PER_PLACE))
    share = min(1.0, SAMPLE / max(total, 1))
    sample = distinct.where(F.pmod("key_a", F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select("vector").toArrow()
    found_schema = "query long, candidate long, coarse double"
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    known = unit(matrix(sample["vector"].combine_chunks()))
    centre, dims = known.mean(0), min(DIMENSIONS, known.shape[1])
    draw = np.random.default_rng(7)
    planes = [np.linalg.qr(draw.standard_normal((known.shape[1], dims)))[0] for _ in range(curves)]
    spread = [np.maximum(((known - centre) @ p).std(0), 1e-9) for p in planes]
    shifts = draw.uniform(-0.5, 0.5, (curves, dims))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit(matrix(batch.column(2)))
            coarse = pa.array(_coarse(units), pa.binary())
            for c in range(curves):
                place = ((units - centre) @ planes[c] / spread[c] + shifts[c]) / 6 + 0.5
                numbers = hilbert_numbers(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.uint16), BITS)
                # Through a buffer, as numpy's own byte strings lose zeros at the end.
                fixed_size = pa.Array.from_buffers(pa.binary(numbers.itemsize), len(numbers), [None, pa.py_buffer(numbers)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(units), c, np.int32)), fixed_size.cast(pa.binary()),
                                                  batch.column(0), batch.column(1), coarse], ["curve", "number", "id", "asks", "coarse"])

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = OFFERED * (k + 1)
        for curve, ids, asks, coarse, first, end in sliding(batches, reach):
            asking, out = first + np.flatnonzero(asks[first:end]), []
            lows = np.maximum(np.searchsorted(curve, curve[asking]), asking - reach)
            highs = np.minimum(np.searchsorted(curve, curve[asking], "right"), asking + reach + 1)
            for at, low, high in zip(asking, lows, highs, strict=True):
                # By distance: products of rounded vectors are too inexact for those close together.
                apart = coarse[low:high] - coarse[at]
                score = -np.einsum("ij,ij->i", apart, apart)
                best = np.argpartition(-score, keep)[:keep] if high - low > keep else np.arange(high - low)
                out.append((np.full(len(best), ids[at]), ids[low + best], score[best].astype(np.float64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query", "candidate", "coarse"])

    entries = distinct.select("id", "asks", "vector").mapInArrow(number, "curve int, number binary, id long, asks boolean, coarse binary")
    # Windows end where a range ends, so ranges are much longer than windows.
    ranges = max(1, -(-total * curves // max(ENTRIES_PER_RANGE, 32 * reach)))
    offers = entries.repartitionByRange(ranges, "curve", "number", "id").sortWithinPartitions("curve", "number", "id").mapInArrow(look_around, found_schema)
    merged = offers.groupBy("query", "candidate").agg(F.max("coarse").alias("coarse"))
    best = fixed(merged.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("coarse"), "candidate"))).where(
        F.col("n") <= RERANKED * (k + 1)).select("query", "candidate"))

    def rank_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.einsum("ij,ij->i", unit(matrix(batch.column(2))), unit(matrix(batch.column(3))))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.clip(score, -1, 1))], ["query", "candidate", "score"])

    of = lambda name: distinct.select(F.col("id").alias(name), F.col("vector").alias(f"{name}_vector"))
    scored = best.join(of("query"), "query").join(of("candidate"), "candidate").select(
        "query", "candidate", "query_vector", "candidate_vector").mapInArrow(rank_exactly, "query long, candidate long, score double")
    classes = scored.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "candidate"))).where(
        F.col("n") <= k + 1).drop("n")
    # From distinct vectors back to rows: up to k + 1 ids of each neighbour, and every query with its vector.
    named = distinct.select("id", *keys)
    neighbours = fixed(classes.join(named.withColumnRenamed("id", "candidate"), "candidate").join(first_ids, keys).select(
        "query", F.col("id").alias("neighbour"), "score").withColumn("n", F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "neighbour"))).where(F.col("n") <= k + 1).groupBy("query").agg(
            F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "neighbour"))).alias("list")))
    lists = fixed(neighbours.join(named.withColumnRenamed("id", "query"), "query").select(*keys, "list"))
    asked = keyed.where("asks").select("id", *keys).join(lists, keys)
    others = F.slice(F.filter("list", lambda x: x["neighbour"] != F.col("id")), 1, k)
    return asked.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.neighbour").alias(id_col), (-F.col("x.far")).alias("score"))
