"""Landed text whose types, date order or records are in doubt, on small made-up files."""

import pytest
from starloom.operators.gates import GateFailed
from starloom.plans import covid_jobs, happiness_jobs, taxi_jobs


def write(path, text):
    with open(path, "w", newline="") as out:
        out.write(text)
    return path


def test_date_order_is_settled_by_each_source(spark):
    rows = [
        (1, "d", "03/04/2024 10:00:00"), (2, "d", "31/01/2024 10:00:00"), (3, "m", "03/04/2024 10:00:00"), (4, "m", "01/31/2024 23:00:00"),
        (5, None, "02/03/2024 00:00:00"), (6, None, "04/13/2024 00:00:00"), (7, "both", "05/06/2024 00:00:00"), (8, "d", "13/13/2024 00:00:00"),
    ]
    found = taxi_jobs.pickup_times_in_any_order(spark.createDataFrame(rows, "row_id long, VendorID string, pickup_datetime string"))
    assert {r["row_id"]: (r["day_first"], r["pickup_datetime"] and str(r["pickup_datetime"])) for r in found.collect()} == {
        1: (True, "2024-04-03 10:00:00"), 2: (True, "2024-01-31 10:00:00"), 3: (False, "2024-03-04 10:00:00"), 4: (False, "2024-01-31 23:00:00"),
        5: (False, "2024-02-03 00:00:00"), 6: (False, "2024-04-13 00:00:00"), 7: (None, None), 8: (True, None),
    }


def test_line_breaks_keep_records_whole(spark, scratch):
    names = [f.name for f in spark.createDataFrame([], taxi_jobs.LANDED_TRIPS_SCHEMA).schema]
    rows = [f'{i},{",".join(chr(34) + f"v{chr(10)}{i}" + chr(34) for _ in names[1:19])},1.5,2.5,3.5,4.5' for i in range(50)]
    path = write(f"{scratch}/trips.csv", "\n".join([",".join(names), *rows, ""]))
    for df in (taxi_jobs.read_landed_trips(spark, path), taxi_jobs.read_landed_trips_text(spark, path)):
        assert sorted((r["row_id"], r["VendorID"]) for r in df.collect()) == [(i, f"v\n{i}") for i in range(50)]
    names = [f.name for f in spark.createDataFrame([], covid_jobs.LANDED_DAILY_SCHEMA).schema]
    path = write(f"{scratch}/days.csv", f'{",".join(names)}\n"A\nB",,"x\n",2020-01-01,1,1,1,1,1\n')
    assert [(r["iso_code"], str(r["date"])) for r in covid_jobs.read_landed_keys(spark, path).collect()] == [("A\nB", "2020-01-01")]


def test_landed_stars_name_what_is_missing(spark, scratch):
    path = write(f"{scratch}/covid.csv", "iso_code,date,total_cases,new_cases,total_deaths,population\nA,2020-01-01,1,1,0,5\n")
    with pytest.raises(GateFailed) as err:
        covid_jobs.star_from_csv(spark, path)
    assert {f.split(":")[0] for f in err.value.failed} == {"location", "new_deaths"}
    years = {2019: write(f"{scratch}/a.csv", "country,score\nNA,1\n"), 2020: write(f"{scratch}/b.csv", "ladder_score,country_name\n2,None\n")}
    with pytest.raises(GateFailed, match="2019 rows.*2020 rows"):
        happiness_jobs.star_from_csv(spark, years)


def test_landed_scores_that_are_no_numbers_are_null(spark, scratch):
    scores = ["NA", "Infinity", "1e999", "", "text", "1.5d"] + [f" {k}.5 " for k in range(100)]
    lines = [f"NA{k or ''},{s}" for k, s in enumerate(scores)]
    years = {
        2019: write(f"{scratch}/a.csv", "\n".join(["country,score", *lines, ""])),
        2020: write(f"{scratch}/b.csv", "\n".join(["ladder_score,country_name", *[f"{k},None{k}" for k in range(100)], ""])),
    }
    rows = happiness_jobs.star_from_csv(spark, years).where("year = 2019").collect()
    assert {(r["country"], r["score"]) for r in rows} == {(f"NA{k + 6}", k + 0.5) for k in range(100)}
