"""COVID and happiness operators on small made-up tables with gaps, repeats and ties."""

import datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators import gates
from starloom.plans import covid, happiness

DAY = datetime.date(2021, 3, 1)
DAILY = ("iso_code string, continent string, location string, date date, total_cases double, new_cases double, "
         "total_deaths double, new_deaths double, population double")


def days(offsets, iso="AAA", pop=1000.0):
    rows = []
    total = 0.0
    for k, (off, new) in enumerate(offsets):
        total += new or 0.0
        rows.append((iso, "X", "Xland", DAY + datetime.timedelta(days=off), total, new, total / 10, None if k % 3 else 1.0, pop))
    return rows


def test_rolling_mean_skips_missing_days(spark):
    offsets = [(0, 10.0), (1, None), (3, 30.0), (9, 90.0), (10, -5.0), (16, 1.0)]
    df = spark.createDataFrame(days(offsets) + days(offsets[:2]), DAILY)  # repeats of two country-days
    got = {r.date: r.new_cases_7d_avg for r in covid.with_rolling(covid.country_days(df)).collect()}
    for off, _ in offsets:
        d = DAY + datetime.timedelta(days=off)
        window = [v for o, v in offsets if 0 <= off - o <= 6 and v is not None]
        expected = sum(window) / len(window) if window else None
        assert got[d] == (pytest.approx(expected) if expected is not None else None)


def test_rates_with_zero_and_null_denominators(spark):
    rows = days([(0, 5.0), (1, 0.0)], iso="ZERO", pop=0.0) + days([(0, 5.0)], iso="NULL", pop=None)
    rows += [("NOCASE", "X", "N", DAY, 0.0, 0.0, 0.0, 0.0, 10.0)]
    got = {(r.iso_code, r.date): r for r in covid.with_rates(covid.country_days(spark.createDataFrame(rows, DAILY))).collect()}
    assert got[("ZERO", DAY)].new_cases_per_million is None
    assert got[("NULL", DAY)].total_cases_per_million is None
    assert got[("NOCASE", DAY)].case_fatality_rate is None
    assert got[("NOCASE", DAY)].new_cases_per_million == 0.0


def test_upsert_takes_newest_revision_and_is_idempotent(spark):
    stored = spark.createDataFrame(days([(0, 1.0), (1, 2.0)]), DAILY)
    schema = DAILY + ", revised_at timestamp_ntz"
    t = datetime.datetime(2024, 1, 1)
    updates = spark.createDataFrame(
        [
            ("AAA", "X", "Xland", DAY, 9.0, None, 1.0, 1.0, 1000.0, t),
            ("AAA", "X", "Xland", DAY, 7.0, 7.0, 1.0, 1.0, 1000.0, t + datetime.timedelta(hours=1)),
            ("AAA", "X", "Xland", DAY, 7.0, 7.0, 1.0, 1.0, 1000.0, t + datetime.timedelta(hours=1)),
            ("AAA", "X", "Xland", DAY + datetime.timedelta(days=5), 3.0, 3.0, 0.0, 0.0, 1000.0, t),
        ],
        schema,
    )
    once = covid.merge_revisions(stored, updates)
    got = {r.date: (r.total_cases, r.revised_at) for r in once.collect()}
    assert got == {
        DAY: (7.0, t + datetime.timedelta(hours=1)),
        DAY + datetime.timedelta(days=1): (3.0, None),
        DAY + datetime.timedelta(days=5): (3.0, t),
    }
    twice = covid.merge_revisions(once, updates)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    # An older revision delivered later changes neither values nor stamps.
    late = updates.withColumn("total_cases", F.lit(99.0)).withColumn("revised_at", F.lit(t - datetime.timedelta(days=1)))
    after = {r.date: (r.total_cases, r.revised_at) for r in covid.merge_revisions(once, late.filter(F.col("date") == DAY)).collect()}
    assert after == got


def test_ingest_names_every_short_year(spark):
    frames = {
        2019: spark.createDataFrame([("a", 1.0)] * 100, "country string, score double"),
        2020: spark.createDataFrame([("b", 1.0)] * 99, "country_name string, ladder_score double"),
        2021: spark.createDataFrame([], "country_name string, ladder_score double"),
    }
    with pytest.raises(gates.GateFailed) as err:
        happiness.ingest_counts(frames)
    assert [f.split(":")[0] for f in err.value.failed] == ["happiness 2020 rows", "happiness 2021 rows"]


def test_harmonize_trims_dedupes_and_keeps_highest(spark):
    frames = {
        2019: spark.createDataFrame(
            [(" Norway ", 7.5), ("Norway", 7.1), ("NORWAY", 6.0), ("  ", 5.0), ("Chad", None), ("Chad", None)],
            "country string, score double",
        ),
        # the 2020 file lists its columns in another order
        2020: spark.createDataFrame([(7.4, "Norway"), (None, "Chad"), (4.0, "Chad")], "ladder_score double, country_name string"),
    }
    got = sorted(tuple(r) for r in happiness.harmonize(frames).collect())
    assert got == [("Chad", 2019, None), ("Chad", 2020, 4.0), ("NORWAY", 2019, 6.0), ("Norway", 2019, 7.5),
                   ("Norway", 2020, 7.4)]
    ranks = {(r.country, r.year): r.rank for r in happiness.ranked(happiness.harmonize(frames)).collect()}
    assert ranks == {("Norway", 2019): 1, ("NORWAY", 2019): 2, ("Norway", 2020): 1, ("Chad", 2020): 2}


def test_normalize_is_null_when_all_scores_tie(spark):
    frames = {2019: spark.createDataFrame([("a", 5.0), ("b", 5.0)], "country string, score double")}
    assert [r.score_norm for r in happiness.normalized(happiness.harmonize(frames)).collect()] == [None, None]


def test_landed_text_scores_are_numbers_or_null(spark):
    # Made-up survey as a CSV export would land it: scores as text, with missing-value tokens.
    landed = spark.createDataFrame([("Oslo", "7.5"), ("Bern", "NA"), ("Rome", "NaN"), ("Riga", ""), ("Kiel", " 6.25 ")], "country string, score string")
    got = {r.country: r.score for r in happiness.harmonize({2019: landed}).collect()}
    assert got == {"Oslo": 7.5, "Bern": None, "Rome": None, "Riga": None, "Kiel": 6.25}


def test_names_lose_unicode_white_space(spark):
    # made-up names padded with no-break, ideographic and thin spaces
    frames = {2019: spark.createDataFrame([("\u00a0Oslo\u3000", 7.0), ("Oslo\u2009", 6.0), ("\x1cBern", 5.0)],
                                          "country string, score double")}
    assert sorted(tuple(r) for r in happiness.harmonize(frames).collect()) == [("Bern", 2019, 5.0), ("Oslo", 2019, 7.0)]


def test_distributed_rolling_mean_equals_window(spark, data_root):
    import os

    from starloom.operators.analytics import rolling_mean

    df = covid.country_days(spark.read.parquet(os.path.join(data_root, "odd", "covid_daily.parquet")))
    cols = {"new_cases": "a", "new_deaths": "b"}
    by_window = {(r.iso_code, r.date): (r.a, r.b) for r in rolling_mean(df, cols, ["iso_code"], "date").collect()}
    spread = rolling_mean(df, cols, ["iso_code"], "date", distributed=True)
    got = {(r.iso_code, r.date): (r.a, r.b) for r in spread.collect()}
    assert got.keys() == by_window.keys()
    for k, (a, b) in by_window.items():
        assert got[k][0] == (pytest.approx(a) if a is not None else None)
        assert got[k][1] == (pytest.approx(b) if b is not None else None)
