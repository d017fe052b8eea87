"""Differences between a table and a copy, compared with counting their rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from vaultkit.operators import reconcile
from vaultkit.operators.reconcile import differences

SCHEMA = "part int, off long, name string, place struct<x:int,at:timestamp_ntz>, codes array<string>"


def plain(source, copy):
    out = {}
    for key in {r[:2] for r in source + copy}:
        s, c = (Counter(map(repr, (r for r in side if r[:2] == key))) for side in (source, copy))
        if s != c:
            out[key] = "missing" if not c else "extra" if not s else "changed" if set(s) != set(c) else "missing" if s - c else "doubled"
    return out


def test_planted_faults(spark):
    draw = random.Random(6)
    at = dt.datetime(2024, 1, 1)
    row = lambda k: (draw.choice([0, 1, None]), k, draw.choice([None, "a", "A", "a "]), draw.choice([None, (1, at), (None, None)]), draw.choice([None, [], ["x", None]]))
    source = [row(k) for k in range(600)]
    source += source[:5]
    copy = [r for r in source if r[1] % 50 != 3] + [r for r in source if r[1] % 60 == 7] + [row(k) for k in range(600, 605)]
    copy = [(*r[:2], None, *r[3:]) if r[1] % 70 == 9 else (*r[:3], (1, at + dt.timedelta(microseconds=1)), r[4]) if r[1] % 80 == 5 else r for r in copy]
    copy.remove(next(r for r in copy if r[1] == 4))  # one of two equal rows
    expected = plain(source, copy)
    assert set(expected.values()) == {"missing", "extra", "changed", "doubled"}
    a, b = spark.createDataFrame(source, SCHEMA), spark.createDataFrame(copy, SCHEMA).repartition(5)
    for levels in ((12, 24), (2,), (1, 3, 40)):
        assert {(r.part, r.off): r.Difference for r in differences(a, b, ["part", "off"], levels).collect()} == expected


def test_equal_tables_are_not_compared_by_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 3, k, str(k), None, None) for k in range(200)], SCHEMA)
    levels = []
    sums = reconcile._sums
    monkeypatch.setattr(reconcile, "_sums", lambda df, bits, side: levels.append(bits) or sums(df, bits, side))
    assert differences(rows, rows.repartition(7), ["part", "off"]).count() == 0 and levels == [12, 12]
    assert differences(rows.limit(0), rows.limit(0), ["part", "off"]).count() == 0
    assert differences(rows, rows.limit(0), ["part", "off"]).where("Difference = 'missing'").count() == 200
    with pytest.raises(ValueError):
        differences(rows, rows.drop("name"), ["part", "off"])
