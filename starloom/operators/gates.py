"""Validation gates.

Each gate returns a small DataFrame of ``(check, observed, expected, passed)``
so its outcome is data that can be stored, compared and reported; ``enforce``
turns failed rows into an exception. Row-count gates are one aggregate per
table (parquet answers a bare count from file footers); column gates read the
schema only and start no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_SCHEMA = "check string, observed bigint, expected bigint, passed boolean"


class GateFailed(RuntimeError):
    """A validation gate found at least one failing check."""

    def __init__(self, failed):
        self.failed = list(failed)
        super().__init__("failed checks: " + "; ".join(self.failed))


def _count_check(name: str, df: DataFrame, expected: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(name).alias("check"),
        F.col("observed").cast("bigint").alias("observed"),
        F.lit(expected).cast("bigint").alias("expected"),
        (F.col("observed") >= F.lit(expected)).alias("passed"),
    )


def check_row(name: str, observed: int, expected: int, spark: SparkSession) -> DataFrame:
    """A single check from an already known count: passed when observed >= expected."""
    return spark.createDataFrame([(name, int(observed), int(expected), int(observed) >= int(expected))], CHECK_SCHEMA)


def min_rows(tables: dict, n: int = 100) -> DataFrame:
    """One check per named table: at least ``n`` rows, exactly ``n`` passes."""
    checks = [_count_check(name, df, n) for name, df in tables.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def non_empty(df: DataFrame, check: str = "non-empty") -> DataFrame:
    """One check: the table holds at least one row."""
    return _count_check(check, df, 1)


def required_columns(spark: SparkSession, df: DataFrame, required) -> DataFrame:
    """One check per required column: present by exact name, case included."""
    have = set(df.columns)
    rows = [(c, 1 if c in have else 0, 1, c in have) for c in required]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def any_of_columns(spark: SparkSession, frames: dict, requirements: dict, key: str = "year") -> DataFrame:
    """Per key and requirement, the first accepted column name present, else null."""
    rows = []
    for k, df in frames.items():
        have = set(df.columns)
        for requirement, accepted in requirements.items():
            found = next((c for c in accepted if c in have), None)
            rows.append((k, requirement, found, found is not None))
    return spark.createDataFrame(rows, f"{key} int, requirement string, observed string, passed boolean")


def schemas(spark: SparkSession, frames: dict, key: str = "year") -> DataFrame:
    """Each source's column names in file order: (key, 1-based position, column)."""
    rows = [(k, i + 1, c) for k, df in frames.items() for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, f"{key} int, position int, column string")


def enforce(result: DataFrame) -> DataFrame:
    """Raise ``GateFailed`` naming every failed row; return the result otherwise.

    A row is named by its columns before ``observed``. Gate results are a
    handful of rows, so collecting them is bounded; the returned rows are the
    collected ones, so the checks run once.
    """
    rows = result.collect()
    names = result.columns[: result.columns.index("observed")]
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(
            f"{' '.join(str(r[n]) for n in names)}: observed {r['observed']}"
            + (f", expected {r['expected']}" if "expected" in r else "")
            for r in failed
        )
    return result.sparkSession.createDataFrame(rows, result.schema)
