import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vaultkit.llm import vector_dedup, vector_search

ODD = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def table(spark, points, labels, extra="query int"):
    rows = [(i, [float(x) for x in p], int(c), 1) for i, (p, c) in enumerate(zip(points, labels, strict=True))]
    rows += [(10**6 + i, v, 0, 1) for i, v in enumerate(ODD)] + [(10**6 + 50, rows[0][1], None, 1)]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<float>, label int, {extra}")


def unit(points):
    points = np.asarray(points, np.float32).astype(float)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = cells[np.argsort(vector_search.hilbert_numbers(cells, 2))]
    assert len(np.unique(vector_search.hilbert_numbers(cells, 2))) == 64
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_neighbours_equal_comparing_all_where_the_window_holds_all(spark):
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.standard_normal((150, 8)), np.repeat(draw.standard_normal((1, 8)), 40, 0), draw.standard_normal((1, 8))])
    vectors = table(spark, points, np.zeros(len(points)))
    got = vector_search.nearest(vectors, F.col("vec_id") % 10 == 0, curves=4).collect()
    cosine = np.round(unit(points) @ unit(points).T, 12)
    # The row without a label holds the first vector again.
    cosine = np.pad(cosine, ((0, 1), (0, 1)))
    cosine[-1], cosine[:, -1] = cosine[0], cosine[:, 0]
    cosine[-1, -1] = 1
    ids = [*range(len(points)), 10**6 + 50]
    found = {}
    for r in sorted(got, key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == [i for i in ids if i % 10 == 0]
    for query, near in found.items():
        q = ids.index(query)
        best = sorted((-cosine[q, k], ids[k]) for k in range(len(ids)) if k != q)[:5]
        assert [i for i, _ in near] == [i for _, i in best]
        assert np.allclose([s for _, s in near], [-c for c, _ in best], atol=1e-9)
    assert vector_search.nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_recall_on_given_embeddings(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    local = vectors.toPandas()
    units = unit(np.stack(local.embedding))
    ids, hits, total = local.vec_id.to_numpy(), 0, 0
    found = vector_search.nearest(vectors, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id").vec_id.apply(set)
    for q in np.flatnonzero(ids % 50 == 0):
        cosine = units @ units[q]
        cosine[q] = -2
        best = set(ids[np.lexsort((ids, -cosine))[:5]])
        hits, total = hits + len(best & found[ids[q]]), total + 5
    assert hits >= 0.9 * total


def recall(spark, points, queries, **options):
    """Share of the five nearest of some rows that are found."""
    points = np.asarray(points, np.float32)
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)), "embedding": pa.FixedSizeListArray.from_arrays(
        points.ravel(), points.shape[1]).cast(pa.list_(pa.float32()))}))
    found = vector_search.nearest(vectors, F.col("vec_id").isin([int(q) for q in queries]), **options).toPandas().groupby("query_id").vec_id.apply(set)
    units, hits = unit(points), 0
    for q in queries:
        cosine = units @ units[q]
        cosine[q] = -2
        hits += len(found[q] & set(np.argpartition(-cosine, 5)[:5]))
    return hits / (5 * len(queries))


@pytest.mark.parametrize("size", [40_000, 200_000])
def test_recall_holds_as_the_table_grows(spark, size):
    points = np.random.default_rng(11).standard_normal((size, 16))
    assert recall(spark, points, range(100), curves=12) >= 0.9


@pytest.mark.parametrize("size", [60_000, 120_000])
def test_recall_with_all_curves_where_windows_hold_a_part_of_the_table(spark, size):
    points = np.random.default_rng(17).standard_normal((size, 64))
    assert recall(spark, points, range(100)) >= 0.9


@pytest.mark.parametrize("sizes", [[1], [5, 0, 3], [1] * 50, [40, 7, 60], []])
def test_windows_slide_over_all_entries(sizes):
    total, reach, asked = sum(sizes), 4, []
    entries = pa.table({"curve": pa.array(np.zeros(total, np.int32)), "id": np.arange(total), "asks": pa.array([True] * total, pa.bool_()),
                        "coarse": pa.array([np.float32(1).tobytes() + np.int16(i).tobytes() for i in range(total)], pa.binary())})
    starts = np.cumsum([0, *sizes])
    batches = (entries.slice(a, n).combine_chunks().to_batches()[0] for a, n in zip(starts, sizes) if n)
    for _, ids, _, coarse, first, end in vector_search.sliding(batches, reach):
        assert (coarse[:, 0] == ids).all()
        for at in range(first, end):
            asked.append(ids[at])
            window = ids[max(0, at - reach):at + reach + 1]
            assert window.tolist() == list(range(max(0, ids[at] - reach), min(total, ids[at] + reach + 1)))
    assert asked == list(range(total))


@pytest.mark.parametrize("spread", [0.02, 0.001])
def test_recall_holds_within_a_dense_group(spark, spread):
    draw = np.random.default_rng(13)
    points = unit(draw.standard_normal((30_000, 16)))
    points[:10_000] = points[0] + spread * draw.standard_normal((10_000, 16))
    assert recall(spark, points, range(100), curves=12) >= 0.9


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    for name, value in (("SEQUENCE", 16), ("BLOCK", 8), ("GROUP", 3)):
        monkeypatch.setattr(vector_dedup, name, value)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((30, 8))
    points = centres[draw.integers(0, 30, 500)] + draw.standard_normal((500, 8)) * draw.choice([0.05, 0.3, 1], (500, 1))
    points = np.concatenate([points, np.repeat(points[:1], 30, 0), points[1:3] * 4])
    labels = np.append(draw.integers(0, 2, 500), np.zeros(32))
    units = unit(points)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(points))
    for _ in range(len(points)):
        group = np.where(linked, group, len(points)).min(1)
    got = {r.vec_id: r for r in vector_dedup.components(table(spark, points, labels, "id int")).collect()}
    assert len(got) == len(points) + len(ODD) + 1
    for k in range(len(points)):
        assert (got[k].n_links, got[k].component_id) == (linked[k].sum() - 1, group[k]), k
    for k, r in got.items():
        assert r.kept == (r.component_id == k) and (k < 10**6 or (r.n_links == 0 and r.kept))
    assert vector_dedup.components(table(spark, points, labels).limit(0)).count() == 0
