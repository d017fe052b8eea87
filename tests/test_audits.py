"""Same-as components, approximate distinct counts, spelling variants and shared hashes."""

import random

from pyspark.sql import functions as F

from vaultkit.functions.hashing import hash_key
from vaultkit.operators.audits import shared_hashes, spelling_variants
from vaultkit.operators.graph import min_label_components
from vaultkit.plans.audit_jobs import approx_flight_keys_per_month


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_follow_long_chains(spark):
    rng = random.Random(5)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(40)]  # one long alias chain
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)]
    edges += [("N119", "X999"), ("X999", None)]  # an alias outside the node list, and a missing one
    got = {r["node"]: r["label"] for r in min_label_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == union_find(nodes, [e for e in edges if e[1] is not None])


def test_approx_keys_within_five_percent(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    approx = {r["DepartureMonth"]: r["ApproxKeys"] for r in approx_flight_keys_per_month(spark, source).collect()}
    flight = spark.read.parquet(f"{source}/flight.parquet")
    exact = {r["m"]: r["n"] for r in flight.groupBy(F.date_format("ScheduledDepartureTime", "yyyy-MM").alias("m")).agg(
        F.countDistinct(hash_key("AirlineCode", "FlightNumber", "ScheduledDepartureTime")).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_spelling_variants_and_shared_hashes(spark):
    codes = spark.createDataFrame([("JFK",), ("jfk",), (" JFK",), ("JFK",), ("LAX",), (None,)], "code string")
    got = [(r["NormalizedCode"], r["variant_count"], list(r["variants"])) for r in spelling_variants(codes).collect()]
    assert got == [("JFK", 3, [" JFK", "JFK", "jfk"])]
    members = spark.createDataFrame([("h1", "HubA:x"), ("h1", "HubB:x"), ("h1", "HubA:x"), ("h2", "HubA:y")],
                                    "HashKey string, member string")
    shared = [(r["HashKey"], r["pair_count"], list(r["members"])) for r in shared_hashes(members).collect()]
    assert shared == [("h1", 2, ["HubA:x", "HubB:x"])]


def test_a_chain_in_any_order_settles(spark):
    order = [0, *range(60, 0, -1)]
    edges = [(f"N{a:03}", f"N{b:03}") for a, b in zip(order, order[1:], strict=False)]
    got = min_label_components(spark.createDataFrame([("alone",)], "node string"), spark.createDataFrame(edges, "src string, dst string"))
    assert {(r["node"], r["label"]) for r in got.collect()} == {(f"N{k:03}", "N000") for k in range(61)} | {("alone", "alone")}
