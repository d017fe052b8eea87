"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors with a cosine of at least the threshold are at most epsilon
apart, and no farther in any projection. Vectors are sorted by their cells of
width epsilon on the leading principal dimensions and cut into sequences. Pairs
of sequences whose bounding boxes are more than epsilon apart are never joined;
the others are halved again and again, leaving out distant halves, until small
blocks are compared in full. A pair of sequences returns the number of links of
each vector and the groups they form, not the links themselves. Neighbouring sequences
travel together: one is sent once per group of others that it may link with.

Equal vectors are compared once and counted as often as they occur.

Defined results: vectors that are NULL, of zero length, or hold a NULL or a
non-finite component link with nothing, nor do rows without a label; vectors
link only within a label and with vectors of their length; rows without an id
are left out; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.vector_search import matrix, unit, usable
from vaultkit.operators.graph import min_label_components
from vaultkit.session import fixed

#: Leading principal dimensions; how many of them the sequences are matched on; vectors in a sequence and in the smallest block.
DIMENSIONS, MATCHED = 6, 2
SEQUENCE, BLOCK = 1024, 128
#: Neighbouring sequences in a group. A task holds two groups at a time.
GROUP = 16
#: Vectors, on average, that the principal dimensions are computed from.
SAMPLE = 20_000


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance between the bounding boxes of two sets of points."""
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    return float(np.sqrt((gap ** 2).sum()))


def _join(a: slice, b: slice, places: tuple, units: tuple, epsilon: float, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of linked vectors of two sequences."""
    if _apart(places[0][a], places[1][b]) > epsilon:
        return
    sizes = a.stop - a.start, b.stop - b.start
    if max(sizes) <= BLOCK:
        left, right = np.nonzero(units[0][a] @ units[1][b].T >= cosine)
        yield left + a.start, right + b.start
        return
    halves = lambda s: (slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop))
    for x in halves(a) if sizes[0] > BLOCK else (a,):
        for y in halves(b) if sizes[1] > BLOCK else (b,):
            yield from _join(x, y, places, units, epsilon, cosine)


def components(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
               label_col: str = "label") -> DataFrame:
    """Per row: id, ``n_links``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is that id)."""
    # Distances are computed from rounded numbers; the margin keeps pairs at the threshold.
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    able = usable(F.col("vector")) & F.col("label").isNotNull()
    keys = ["label", "key_a", "key_b"]
    keyed = rows.where(able).withColumns({"key_a": F.xxhash64("vector"), "key_b": F.hash("vector")})
    distinct = fixed(keyed.groupBy(*keys).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    share = min(1.0, SAMPLE / max(distinct.count(), 1))
    sample = distinct.where(F.pmod("key_a", F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select("vector").toArrow()
    by_size: dict[int, list[int]] = {}
    for k, n in enumerate(sample["vector"].combine_chunks().value_lengths().to_pylist() if sample.num_rows else []):
        by_size.setdefault(n, []).append(k)
    axes = {}
    for n, own in by_size.items():
        units = unit(matrix(sample["vector"].combine_chunks().take(pa.array(own))))
        axes[n] = np.linalg.eigh(units.T @ units - len(units) * np.outer(units.mean(0), units.mean(0)))[1][:, ::-1][:, :DIMENSIONS]

    def project(units: np.ndarray) -> np.ndarray:
        n = units.shape[1]
        places = units @ (axes[n] if n in axes else np.eye(n)[:, :DIMENSIONS])
        return np.pad(places, ((0, 0), (0, DIMENSIONS - places.shape[1])))

    cells = [f"cell{k}" for k in range(DIMENSIONS)]

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(3)
            sizes = column.value_lengths().to_numpy()
            for n in np.unique(sizes):
                own = pa.array(np.flatnonzero(sizes == n))
                grid = np.floor(project(unit(matrix(column.take(own)))) / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*[c.take(own) for c in batch.columns], pa.array(np.full(len(own), n, np.int32)), *map(pa.array, grid.T)],
                                                 ["label", "id", "copies", "vector", "size", *cells])

    label = distinct.schema["label"].dataType.simpleString()
    vector = distinct.schema["vector"].dataType.simpleString()
    sorted_schema = f"label {label}, id long, copies long, vector {vector}, size int, " + ", ".join(f"{c} int" for c in cells)
    block_schema = f"label {label}, size int, team long, name long, low array<double>, high array<double>, ids array<long>, copies array<long>, vectors binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequences of sorted vectors, each of one label and vector length, in groups named after their first."""
        team = {"label": None, "name": 0, "members": 0}

        def sequences(table: pa.Table) -> Iterator[pa.RecordBatch]:
            for low in range(0, table.num_rows, SEQUENCE):
                part = table.slice(low, SEQUENCE).combine_chunks()
                units = unit(matrix(part["vector"].combine_chunks()))
                places = project(units)
                ids = part["id"].to_numpy()
                of = part["label"][0], part["size"][0]
                if team["label"] != of or team["members"] == GROUP:
                    team.update(label=of, name=int(ids[0]), members=0)
                team["members"] += 1
                yield pa.RecordBatch.from_arrays(
                    [part["label"].combine_chunks()[:1], part["size"].combine_chunks()[:1], pa.array([team["name"]], pa.int64()), pa.array([int(ids[0])], pa.int64()),
                     *[pa.array([x.tolist()]) for x in (places.min(0), places.max(0), ids, part["copies"].to_numpy())],
                     pa.array([units.tobytes()], pa.binary())], ["label", "size", "team", "name", "low", "high", "ids", "copies", "vectors"])

        waiting, count = [], 0
        for batch in batches:
            waiting, count = [*waiting, batch], count + batch.num_rows
            if count < 8 * SEQUENCE:
                continue
            table = pa.Table.from_batches(waiting)
            yield from cut_groups(table, sequences)
            waiting, count = [], 0
        if count:
            yield from cut_groups(pa.Table.from_batches(waiting), sequences)

    def cut_groups(table: pa.Table, sequences) -> Iterator[pa.RecordBatch]:
        groups = table.select(["label", "size"]).to_pandas()
        edges = np.flatnonzero((groups != groups.shift()).any(axis=1).to_numpy())
        for a, b in zip(edges, [*edges[1:], table.num_rows], strict=True):
            yield from sequences(table.slice(a, b - a))

    placed = distinct.select("label", "id", "copies", "vector").mapInArrow(order, sorted_schema)
    blocks = fixed(placed.repartitionByRange("label", "size", *cells, "id").sortWithinPartitions("label", "size", *cells, "id").mapInArrow(cut, block_schema))
    boxes = blocks.select("label", "size", "team", "name", "low", "high")

    def in_cells(spread: int, name: str) -> DataFrame:
        """Boxes under every cell of the first dimensions that they reach, or that their neighbours could."""
        out = boxes.select("label", "size", *[F.col(c).alias(f"{c}_{name}") for c in ("team", "name", "low", "high")])
        for k in range(MATCHED):
            cell = lambda c, d: F.floor(F.col(f"{c}_{name}")[k] / epsilon) + d
            out = out.withColumn(f"m{k}", F.explode(F.sequence(cell("low", -spread), cell("high", spread))))
        return out

    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x) <= epsilon * epsilon
    in_order = (F.col("team_a") < F.col("team_b")) | ((F.col("team_a") == F.col("team_b")) & (F.col("name_a") <= F.col("name_b")))
    pairs = fixed(in_cells(0, "a").join(in_cells(1, "b"), ["label", "size", *[f"m{k}" for k in range(MATCHED)]]).where(
        near & in_order).select("team_a", "team_b", "name_a", "name_b").distinct())

    def link(members: pa.Table, near: pa.Table) -> pa.Table:
        """Links between two groups of sequences."""
        held = {r["name"]: (np.array(r["ids"]), np.array(r["copies"]), np.frombuffer(r["vectors"], np.float64).reshape(len(r["ids"]), -1))
                for r in members.to_pylist()}
        places = {name: project(units) for name, (_, _, units) in held.items()}
        none = np.empty(0, np.int64)
        found = [*linked_vectors(held, places, near), (none, none, none)]
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["id", "n", "first"])

    def linked_vectors(held: dict, places: dict, near: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Per pair of sequences: ids of the linked vectors, how many they link with, and the smallest id of their group."""
        for a, b in zip(near["name_a"].to_pylist(), near["name_b"].to_pylist(), strict=True):
            ids, copies, units = zip(held[a], held[b], strict=True)
            found = list(_join(slice(0, len(ids[0])), slice(0, len(ids[1])), (places[a], places[b]), units, epsilon, cosine))
            if not found:
                continue
            left, right = (np.concatenate(x) for x in zip(*found, strict=True))
            same = a == b
            if same:
                left, right = left[left != right], right[left != right]
            if not len(left):
                continue
            n = np.bincount(left, copies[1][right], len(ids[0])), np.bincount(right, copies[0][left], len(ids[1]))
            # The smallest id of each group within this pair of sequences.
            first, second = ids[0].copy(), ids[1].copy()
            while True:
                before = first.sum(), second.sum()
                np.minimum.at(first, left, second[right])
                np.minimum.at(second, right, first[left])
                if (first.sum(), second.sum()) == before:
                    break
            sides = [(ids[0], n[0], first)] + [(ids[1], n[1], second)] * (not same)
            if same:
                first[:] = np.minimum(first, second)
            columns = [np.concatenate(x) for x in zip(*sides, strict=True)]
            some = columns[1] > 0
            yield tuple(c[some].astype(np.int64) for c in columns)

    wanted = pairs.select(F.col("team_a").alias("to_a"), F.col("team_b").alias("to_b"), F.explode(F.array("name_a", "name_b")).alias("name")).distinct()
    sent = wanted.join(blocks.select("name", "ids", "copies", "vectors"), "name")
    linked = fixed(sent.groupBy("to_a", "to_b").cogroup(pairs.groupBy("team_a", "team_b")).applyInArrow(link, "id long, n long, first long"))
    links = linked.groupBy("id").agg(F.sum("n").alias("n"))
    groups = min_label_components(linked.select(F.col("id").alias("node")), linked.select(F.col("id").alias("src"), F.col("first").alias("dst")))
    classes = fixed(distinct.select(*keys, "id", "copies").join(links, "id", "left").join(
        groups.select(F.col("node").alias("id"), F.col("label").alias("group")), "id", "left").select(
        *keys, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "id").alias("component_id")))
    every = rows.select("id", F.when(able, F.col("label")).alias("label"), F.xxhash64("vector").alias("key_a"), F.hash("vector").alias("key_b"))
    component = F.coalesce("component_id", "id")
    return every.join(classes, keys, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
