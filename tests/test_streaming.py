"""Streaming jobs over deliveries landing as files, with stops and restarts in between."""

import os
import time

import pyarrow.parquet as pq
import pytest

from starloom.plans import covid, taxi
from starloom.streaming import jobs
from starloom.streaming.taxi import StarLoader
from tests.compare import differences
from starloom.plans import taxi_sql


def land(table_path, folder, name, cuts, order=None):
    """Write slices of a table as separate delivery files, oldest first."""
    table = pq.read_table(table_path)
    if order is not None:
        table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    bounds = [0, *cuts, table.num_rows]
    files = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(folder, f"{name}_{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
        time.sleep(0.02)
    return files


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_star_load_survives_restarts_and_equals_batch(spark, small, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    src = os.path.join(small, "taxi_trips.parquet")
    n = pq.read_metadata(src).num_rows
    table = pq.read_table(src)
    first = table.slice(0, n // 2)
    os.makedirs(landing)
    pq.write_table(first.slice(0, n // 4), os.path.join(landing, "taxi_trips_000.parquet"))
    time.sleep(0.02)
    pq.write_table(first.slice(n // 4), os.path.join(landing, "taxi_trips_001.parquet"))
    jobs.taxi_stream_star(spark, landing, out, files_per_batch=1).fact_trips.count()
    time.sleep(0.02)
    pq.write_table(table.slice(n // 2), os.path.join(landing, "taxi_trips_002.parquet"))
    streamed = jobs.taxi_stream_star_load(spark, landing, out, files_per_batch=1)
    problems = differences(streamed, small, taxi_sql.STAR_JOINED)
    assert not problems, "\n".join(problems)


def test_replayed_batch_writes_nothing_twice(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "taxi_trips.parquet"))
    a, b = raw.filter("row_id <= 1000"), raw.filter("row_id > 1000")
    loader = StarLoader(os.path.join(scratch, "tables"))
    loader(a, 0)
    loader(b, 1)
    loader(b, 1)  # the engine replays a batch whose commit was lost
    problems = differences(loader.result(spark).joined(), small, taxi_sql.STAR_JOINED)
    assert not problems, "\n".join(problems)


def test_running_funnel_and_hourly_windows_equal_batch(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    land(os.path.join(small, "taxi_trips.parquet"), landing, "taxi_trips", [300, 900, 1500])
    funnel_out, hourly_out = os.path.join(scratch, "funnel"), os.path.join(scratch, "hourly")
    jobs.taxi_stream_clean_funnel(spark, landing, funnel_out, files_per_batch=2)
    funnel = jobs.taxi_stream_clean_funnel(spark, landing, funnel_out, files_per_batch=1)
    assert not differences(funnel, small, taxi_sql.CLEANING_FUNNEL)
    hourly = jobs.taxi_stream_hourly_trips(spark, landing, hourly_out, files_per_batch=1)
    assert not differences(hourly, small, taxi_sql.HOURLY_TRIPS)


def test_late_windows_close_and_drop(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    land(os.path.join(small, "taxi_trips.parquet"), landing, "taxi_trips", [500, 1000, 1500])
    windows = jobs.taxi_stream_late_drop_windows(spark, landing, os.path.join(scratch, "w"), files_per_batch=1)
    rows = windows.collect()
    assert rows and all(r.window_end > r.window_start for r in rows)
    assert len({r.window_start for r in rows}) == len(rows)  # each window written once


def test_revision_stream_in_any_order_equals_upsert(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    updates = os.path.join(small, "covid_update.parquet")
    rows = pq.read_metadata(updates).num_rows
    order = list(reversed(range(rows)))
    land(updates, landing, "covid_update", [rows // 3, 2 * rows // 3], order=order)
    os.symlink(os.path.join(small, "covid_daily.parquet"), os.path.join(landing, "covid_daily.parquet"))
    out = os.path.join(scratch, "merge")
    merged = jobs.covid_update_stream_merge(spark, landing, out, files_per_batch=1)
    again = jobs.covid_update_stream_merge(spark, landing, out, files_per_batch=1)  # restart, nothing new
    expected = covid.merge_revisions(
        spark.read.parquet(os.path.join(small, "covid_daily.parquet")), spark.read.parquet(updates)
    )
    for got in (merged, again):
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_late_windows_equal_a_batch_by_batch_replay(spark, small, scratch):
    import datetime as dt

    landing = os.path.join(scratch, "landing")
    land(os.path.join(small, "taxi_trips.parquet"), landing, "taxi_trips", [400, 800, 1200, 1600])
    got = {r.window_start: (r.trips, r.total_fare) for r in jobs.taxi_stream_late_drop_windows(
        spark, landing, os.path.join(scratch, "w"), files_per_batch=1).collect()}

    # Replay: each delivery file is one micro-batch. A row is dropped when its hour window ends at
    # or before the late-event watermark, which is the previous batch's watermark; windows close
    # once they end at or before the current one (the newest pickup seen, less three hours).
    lateness = dt.timedelta(hours=3)
    watermark, late_mark, counts = None, None, {}
    for path in sorted(os.listdir(landing)):
        batch = spark.read.parquet(os.path.join(landing, path))
        trips = taxi.transform(taxi.clean(batch)).filter("pickup_datetime IS NOT NULL")
        rows = trips.select("pickup_datetime", "fare_amount").collect()
        for r in rows:
            start = r.pickup_datetime.replace(minute=0, second=0, microsecond=0)
            if late_mark is not None and start + dt.timedelta(hours=1) <= late_mark:
                continue
            n, fare = counts.get(start, (0, 0.0))
            counts[start] = (n + 1, fare + r.fare_amount)
        late_mark = watermark
        if rows:
            newest = max(r.pickup_datetime for r in rows) - lateness
            watermark = newest if watermark is None else max(watermark, newest)
    expected = {s: v for s, v in counts.items() if s + dt.timedelta(hours=1) <= watermark}
    assert set(got) == set(expected)
    for s, (n, fare) in expected.items():
        assert got[s][0] == n and got[s][1] == pytest.approx(fare)
