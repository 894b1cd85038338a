"""Validation gates and their enforcement."""

import pytest

from starloom.operators import gates


def test_min_rows_boundary(spark):
    t100 = spark.range(100)
    t99 = spark.range(99)
    empty = spark.range(0)
    result = {r.check: (r.observed, r.passed) for r in gates.min_rows({"a": t100, "b": t99, "c": empty}).collect()}
    assert result == {"a": (100, True), "b": (99, False), "c": (0, False)}
    with pytest.raises(gates.GateFailed) as err:
        gates.enforce(gates.min_rows({"a": t100, "b": t99, "c": empty}))
    assert err.value.failed[0].startswith("b") and err.value.failed[1].startswith("c")


def test_required_columns_by_exact_name(spark):
    df = spark.createDataFrame([(1, 2)], "iso_code int, Location int")
    rows = {r.check: r.passed for r in gates.required_columns(spark, df, ["iso_code", "location"]).collect()}
    assert rows == {"iso_code": True, "location": False}
    with pytest.raises(gates.GateFailed, match="location"):
        gates.enforce(gates.required_columns(spark, df, ["iso_code", "location"]))


def test_any_of_columns_picks_first_accepted(spark):
    frames = {
        2019: spark.createDataFrame([("x", 1.0)], "country string, score double"),
        2020: spark.createDataFrame([("x", 1.0, 2.0)], "country_name string, ladder_score double, score double"),
        2021: spark.createDataFrame([("x",)], "Country string"),
    }
    req = {"country": ("country", "country_name"), "score": ("score", "ladder_score")}
    got = {(r.year, r.requirement): r.observed for r in gates.any_of_columns(spark, frames, req).collect()}
    assert got == {(2019, "country"): "country", (2019, "score"): "score", (2020, "country"): "country_name",
                   (2020, "score"): "score", (2021, "country"): None, (2021, "score"): None}
