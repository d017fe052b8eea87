"""Column profiles of rows with NULLs, structs of NULLs, empty arrays and repeated values."""

from vaultkit.operators.audits import column_profile


def test_counts_written_by_hand(spark):
    rows = [("a", (1, None), [], 1), ("A", (1, None), ["x", None], 1), ("a ", (None, None), ["x", None], 2), ("", None, [None, "x"], None), (None, (2, "b"), None, 2)]
    df = spark.createDataFrame(rows, "name string, place struct<x:int,y:string>, codes array<string>, n int")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in column_profile(df, "t").collect()}
    assert got == {"name": (5, 1, 4), "place": (5, 1, 3), "codes": (5, 1, 3), "n": (5, 1, 2)}
    assert [tuple(r)[2:] for r in column_profile(df.limit(0), "t").collect()] == [(0, 0, 0)] * 4


def test_rows_are_not_multiplied_by_columns(spark):
    df = spark.range(10).selectExpr("id", "id % 3 AS few", "cast(id AS string) AS name")
    profile = column_profile(df, "t")
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert {r.column_name: r.distinct_count for r in profile.collect()} == {"id": 10, "few": 3, "name": 10}
