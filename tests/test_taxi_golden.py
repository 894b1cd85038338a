"""Ten hand-made trips with outputs derived by hand, run from the cleaning stage onward."""

import math

import pytest

from starloom.plans import taxi

GOLDEN = [
    (1, "2024-01-06 23:50:00", "2024-01-07 00:05:00", "1", "3.0", "12.0", "2"),
    (2, "2024-01-01 08:00:00", "2024-01-01 08:10:20", "2", "2.0", "9.0", "1.0"),
    (3, "2024-01-02 09:00:00", "2024-01-02 09:10:00", "1", "0", None, "1"),
    (4, "2024-01-02 09:00:00", "2024-01-02 09:10:00", "1", "5.0", "500", "1"),
    (5, "2024-01-02 09:00:00", "2024-01-02 09:10:00", "1", "0", "0", "1"),
    (6, "2024-01-02 09:00:00", "2024-01-02 11:00:00", "1", "100", "250.0", "1"),
    (7, "2024-01-08 08:30:00", "2024-01-08 08:25:00", "1", "1.0", "5.0", " 1"),
    (8, "2024-01-07 10:00:00", "2024-01-07 15:00:00", "3", "40.0", "120.0", None),
    (9, "not-a-date", "2024-01-03 12:00:00", "1", "2.0", "7.0", "2"),
    (10, "2024-01-05 17:00:00", None, None, "4.0", "10.0", "None"),
]
SCHEMA = ("row_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count string, "
          "trip_distance string, fare_amount string, payment_type string")


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA)


def test_funnel(raw):
    rows = [tuple(r) for r in taxi.cleaning_funnel(raw).orderBy("step_no").collect()]
    assert rows == [(1, "nulls", 10, 9, 1), (2, "fare", 9, 7, 2), (3, "distance", 7, 6, 1)]
    summary = taxi.cleaning_summary(raw).first()
    assert (summary.initial_rows, summary.final_rows, summary.removed_rows, summary.pct_removed) == (10, 6, 4, 40.0)


def test_transform_reports(raw):
    cleaned = taxi.clean(raw)
    zero = taxi.transform_report(cleaned, "zero").first()
    assert (zero.input_rows, zero.final_rows, zero.null_durations, zero.negative_durations,
            zero.over_cap_durations, zero.retention_pct) == (6, 6, 2, 1, 1, 100.0)
    assert zero.renamed_columns == ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
    drop = taxi.transform_report(cleaned, "drop").first()
    assert (drop.final_rows, drop.removed_rows, drop.retention_pct) == (5, 1, 83.33)
    assert taxi.transform(cleaned, "drop").count() == 5


def test_star(raw):
    star = taxi.star_in_memory(taxi.transform(taxi.clean(raw)))
    dim_time = [tuple(r) for r in star.dim_time.orderBy("time_id").collect()]
    assert dim_time == [(1, 23, 5, True), (2, 8, 0, False), (3, 10, 6, True), (4, None, None, False), (5, 17, 4, False)]
    dim_payment = [tuple(r) for r in star.dim_payment.orderBy("payment_id").collect()]
    assert dim_payment == [(1, "2"), (2, "1"), (3, None)]
    fact = [tuple(r) for r in star.fact_trips.orderBy("trip_id").collect()]
    inf = math.inf
    expected = [
        (1, 1, 1, 12.0, 3.0, 15.0, 12.0, 4.0, 1),
        (2, 2, 2, 9.0, 2.0, 10.3333, 2.0 / (10.3333 / 60), 4.5, 2),
        (3, 2, 2, 5.0, 1.0, 0.0, inf, 5.0, 1),
        (4, 3, 3, 120.0, 40.0, 240.0, 10.0, 3.0, 3),
        (5, 4, 1, 7.0, 2.0, 0.0, inf, 3.5, 1),
        (6, 5, 3, 10.0, 4.0, 0.0, inf, 2.5, None),
    ]
    assert len(fact) == len(expected)
    for got, want in zip(fact, expected):
        assert got[:6] == want[:6] and got[7:] == want[7:]
        assert got[6] == pytest.approx(want[6])
    joined = star.joined()
    assert joined.count() == 6 and joined.filter("time_id IS NULL OR payment_id IS NULL").count() == 0


def test_unknown_strategy_is_rejected(raw):
    with pytest.raises(ValueError):
        taxi.transform(taxi.clean(raw), "clip")
