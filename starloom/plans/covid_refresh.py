"""A COVID-19 star that later deliveries bring up to date without rebuilding it.

The star lives in one folder. Its country-days and its fact are written month
by month, and every refresh writes only the months it changes into new
folders. A small table of versions says which folder holds which month; it is
written last, so readers see either the star before a refresh or the one after
it, and a refresh that failed can simply run again. Nothing that was written
is ever changed.

A revised day changes its own row and, through the seven-day means, those of
the six days after it. Only these rows are computed anew; the other rows of
their months are copied, and other months are left as they are. Dimension ids
follow the order of codes and dates. When a new member moves the ids of
others, the fact's ids are looked up again, its measures are not.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import latest_per_key, lookup, number_sorted
from starloom.plans import covid
from starloom.sources.tables import write_parquet

log = logging.getLogger("starloom")

MONTH = "month"
VERSION_SCHEMA = "name string, month string, path string, rows bigint"
ATTRIBUTES = ("location", "continent", "population")
FACT_COLUMNS = (
    "country_id", "date_id", *covid.KEYS, *covid.COUNTS, *covid.PER_MILLION.values(), *covid.ROLLING.values(),
    "case_fatality_rate", covid.STAMP,
)


def _month(date: str = "date"):
    return F.date_format(date, "yyyy-MM")


def _months_of(parts: dict, name: str) -> set:
    return {month for table, month in parts if table == name}


def _read(spark: SparkSession, parts: dict, name: str, months=None) -> DataFrame:
    """A table of one version, or only some of its months."""
    paths = {month: path for (table, month), (path, _) in parts.items() if table == name}
    wanted = [path for month, path in sorted(paths.items()) if months is None or month in months]
    if wanted:
        return spark.read.parquet(*wanted)
    return spark.read.parquet(next(iter(paths.values()))).limit(0)


def _moved(before: DataFrame, now: DataFrame, number: str, key: str) -> bool:
    """Whether an earlier member of a dimension has another number now."""
    earlier = before.select(key, F.col(number).alias("__before"))
    return not now.join(earlier, key).where(F.col(number) != F.col("__before")).isEmpty()


class Star:
    """The star stored in ``folder``: load it once, then refresh it with deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.version, self.parts = self._latest()

    def _latest(self) -> tuple[int, dict]:
        try:
            written = self.spark.read.parquet(f"{self.folder}/versions")
        except AnalysisException:  # nothing has been loaded yet
            return 0, {}
        version = written.agg(F.max("version")).first()[0]
        # One row per table and month.
        rows = written.where(F.col("version") == version).collect()
        return int(version), {(r["name"], r["month"]): (r["path"], r["rows"]) for r in rows}

    def read(self, name: str, months=None) -> DataFrame:
        """A table of the current version, or some of its months."""
        return _read(self.spark, self.parts, name, months)

    def _write_months(self, name: str, df: DataFrame, parts: dict) -> None:
        """Write a table's months into a new folder and note them in ``parts``."""
        out = f"{self.folder}/{name}/{self._attempt}"
        df.withColumn(MONTH, _month()).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(out)
        for r in self.spark.read.parquet(out).groupBy(MONTH).count().collect():
            parts[name, str(r[MONTH])] = (f"{out}/{MONTH}={r[MONTH]}", r["count"])

    def _write_whole(self, name: str, df: DataFrame, parts: dict) -> DataFrame:
        out = f"{self.folder}/{name}/{self._attempt}"
        parts[name, "all"] = (out, write_parquet(df, out, mode="errorifexists"))
        return self.spark.read.parquet(out)

    def _start(self) -> dict:
        self._attempt = f"{self.version + 1:08d}-{uuid.uuid4().hex}"
        return dict(self.parts)

    def _commit(self, parts: dict) -> None:
        rows = [(name, month, path, n) for (name, month), (path, n) in parts.items()]
        table = self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1)
        table.write.mode("errorifexists").parquet(f"{self.folder}/versions/version={self.version + 1}")
        self.version, self.parts = self.version + 1, parts

    def load(self, daily: DataFrame) -> None:
        """Store the first delivery; the star must not exist yet."""
        if self.version:
            raise ValueError(f"{self.folder} already holds a star; refresh it instead")
        days = covid.country_days(daily).select(
            *covid.KEYS, *ATTRIBUTES, *covid.COUNTS, F.lit(None).cast("timestamp_ntz").alias(covid.STAMP)
        )
        parts = self._start()
        self._write_months("country_days", days, parts)
        self.parts = parts
        days = self.read("country_days")
        members = days.groupBy("iso_code").agg(F.max(F.struct("date", *ATTRIBUTES)).alias("last")).select("iso_code", "last.*")
        self._finish(parts, members, days.select("date").distinct(), covid.with_rolling(covid.with_rates(days)), None)

    def refresh(self, delivery: DataFrame) -> int:
        """Merge a delivery and bring the star up to date; returns how many country-days it changed.

        Per country-day the newest ``revised_at`` wins, so deliveries may come
        in any order, split in any way, and more than once. Rows without code
        or date are left out; a row without stamp can only add its day.
        """
        if not self.version:
            raise ValueError(f"{self.folder} holds no star yet; load one first")
        given = delivery.where("iso_code is not null and date is not null").select(
            *covid.KEYS, *ATTRIBUTES, *covid.COUNTS, covid.STAMP
        )
        newest = latest_per_key(given, list(covid.KEYS), covid.STAMP)
        parts = self._start()
        touched = {r[0] for r in newest.select(_month()).distinct().collect()}  # bounded by the calendar
        stored = self.read("country_days", touched)
        known = stored.select(*covid.KEYS, F.col(covid.STAMP).alias("__stored"), F.lit(True).alias("__known"))
        newer = F.col("__known").isNull() | (F.col(covid.STAMP).isNotNull() & F.coalesce(F.col(covid.STAMP) > F.col("__stored"), F.col("__stored").isNull()))
        changed_path = f"{self.folder}/changes/{self._attempt}"
        n = write_parquet(newest.join(known, list(covid.KEYS), "left").where(newer).drop("__stored", "__known"), changed_path)
        if not n:
            return 0
        changed = self.spark.read.parquet(changed_path)

        touched = {r[0] for r in changed.select(_month()).distinct().collect()}
        kept = self.read("country_days", touched).join(changed, list(covid.KEYS), "left_anti")
        self._write_months("country_days", kept.unionByName(changed), parts)
        before, self.parts = self.parts, parts

        # The days whose window of seven days holds a changed one.
        reach = F.explode(F.sequence("date", F.date_add("date", covid.ROLLING_DAYS - 1)))
        windows = changed.select("iso_code", reach.alias("date")).distinct()
        later = {r[0] for r in windows.select(_month()).distinct().collect()} & _months_of(parts, "country_days")
        earlier = {r[0] for r in windows.select(_month(F.date_sub("date", covid.ROLLING_DAYS - 1))).distinct().collect()}
        countries = changed.select("iso_code").distinct()
        nearby = self.read("country_days", later | earlier).join(countries, "iso_code", "left_semi")
        measures = covid.with_rolling(covid.with_rates(nearby)).join(windows, list(covid.KEYS), "left_semi")

        # A country's attributes are those of its last day; days are replaced or added, never removed.
        last = changed.groupBy("iso_code").agg(F.max(F.struct("date", *ATTRIBUTES)).alias("new"))
        members = self.read("members").select("iso_code", F.struct("date", *ATTRIBUTES).alias("old")).join(last, "iso_code", "full")
        current = F.when(F.col("old").isNull() | (F.col("new.date") >= F.col("old.date")), F.col("new")).otherwise(F.col("old"))
        members = members.select("iso_code", current.alias("last")).select("iso_code", "last.*")
        dates = self.read("dim_date").select("date").union(changed.select("date")).distinct()
        try:
            self._finish(parts, members, dates, measures, (before, windows, later))
        except BaseException:
            self.parts = before
            raise
        log.info("version %s: %s country-days changed, fact months rewritten: %s", self.version, n, sorted(later))
        return n

    def _finish(self, parts: dict, members: DataFrame, dates: DataFrame, measures: DataFrame, old) -> None:
        """Write the dimensions and the fact's changed months, then make them the current version."""
        members = self._write_whole("members", members, parts)
        numbered = number_sorted(members.drop("date"), ["iso_code"], "country_id")
        countries = self._write_whole("dim_country", numbered.select("country_id", "iso_code", *ATTRIBUTES), parts)
        calendar = self._write_whole("dim_date", covid.dim_date(dates), parts)
        n_countries, n_dates = parts["dim_country", "all"][1], parts["dim_date", "all"][1]

        def with_ids(days: DataFrame) -> DataFrame:
            keyed = lookup(days, countries.select("country_id", "iso_code"), ["iso_code"], size_bound=n_countries)
            return lookup(keyed, calendar.select("date_id", "date"), ["date"], size_bound=n_dates).select(*FACT_COLUMNS)

        fact = with_ids(measures)
        if old is not None:
            before, windows, months = old
            dims = (("dim_country", countries, "country_id", "iso_code"), ("dim_date", calendar, "date_id", "date"))
            if any(_moved(_read(self.spark, before, name), now, number, key) for name, now, number, key in dims):
                months = _months_of(before, "fact_covid")
            copied = _read(self.spark, before, "fact_covid", months).join(windows, list(covid.KEYS), "left_anti")
            fact = fact.unionByName(with_ids(copied.drop("country_id", "date_id")))
        self._write_months("fact_covid", fact, parts)
        self._commit(parts)

    def fact(self) -> DataFrame:
        return self.read("fact_covid")
