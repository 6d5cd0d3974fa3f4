"""Feature history written one period at a time, where a rerun replaces its periods.

Layout under a table folder:

* ``data/version=V/`` the rows one run produced. A table has either a folder
  ``period=P`` for each of its periods, so readers of one period open only its
  files, or, where many periods have few rows, files sorted by ``period``,
* ``columns/`` no rows, only the columns of the table,
* ``manifest/`` one row ``(period, version)`` per period a run covered,
  including periods for which it produced no rows.

A reader keeps, for each period, only the newest version named by the
manifest. Rerunning a range therefore replaces exactly its periods, also
when a period now has no rows, and one run over a range equals many smaller
runs. Nothing is deleted: superseded versions stay until a retention job
removes them. Version ids sort by run start time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat import timeutil as tu

PERIOD = "period"
VERSION = "version"


def new_version() -> str:
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def period_labels(start, end, period="1d") -> list[str]:
    """Labels (yyyy-MM-dd) of the periods in ``[start, end)``; bounded by the run range, not the data."""
    step = tu.micros(period)
    a, b = tu.instant_micros(start), tu.instant_micros(end)
    first = a - a % step
    out = []
    t = first
    while t < b:
        out.append(tu.instant(t).strftime("%Y-%m-%d"))
        t += step
    return out


def period_of(time_col: str, period="1d", shift_us: int = 0):
    step = tu.micros(period)
    us = tu.ts_us(time_col) + F.lit(shift_us)
    return F.date_format(tu.us_ts(tu.floor_us(us, step)), "yyyy-MM-dd")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all periods."""
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns.add(VERSION, "string").add(PERIOD, "string")).parquet(f"{path}/data")


def _write_version(rows: DataFrame, path: str, version: str, folders: bool = False) -> None:
    """Append one run's rows as version ``version``; ``folders``: each period in a folder of its own."""
    rows.sparkSession.createDataFrame([], rows.drop(PERIOD).schema).write.mode("ignore").parquet(f"{path}/columns")
    # Rebalanced, a period has few files however many tasks made its rows.
    out = rows.hint("rebalance", PERIOD).write.partitionBy(PERIOD) if folders else rows.sortWithinPartitions(PERIOD).write
    out.parquet(f"{path}/data/{VERSION}={version}")


def write_periods(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    time_col: str,
    start,
    end,
    period="1d",
    shift_us: int = 0,
    folders: bool = False,
) -> str:
    """Write ``rows`` (all inside ``[start, end)``) as a new version of those periods."""
    version = new_version()
    _write_version(rows.withColumn(PERIOD, period_of(time_col, period, shift_us)), path, version, folders)
    labels = period_labels(tu.instant_micros(start) + shift_us, tu.instant_micros(end) + shift_us, period)
    manifest = spark.createDataFrame([(p, version) for p in labels], f"{PERIOD} string, {VERSION} string")
    manifest.coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    return version


def write_periods_of(spark: SparkSession, rows: DataFrame, path: str, time_col: str, period="1d", shift_us: int = 0) -> str:
    """Write ``rows`` as a new version of exactly the periods they fall in (no empty periods recorded)."""
    version = new_version()
    _write_version(rows.withColumn(PERIOD, period_of(time_col, period, shift_us)), path, version)
    written = _stored(spark, path).where(F.col(VERSION) == version)
    written.select(PERIOD, VERSION).distinct().write.mode("append").parquet(f"{path}/manifest")
    return version


def read_periods(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The current rows of the periods labelled ``first`` to ``last``: for each, the newest version named by the manifest."""
    manifest = spark.read.parquet(f"{path}/manifest")
    current = manifest.groupBy(PERIOD).agg(F.max(VERSION).alias(VERSION))
    data = _stored(spark, path)
    if first is not None:
        data = data.where(F.col(PERIOD) >= first)
    if last is not None:
        data = data.where(F.col(PERIOD) <= last)
    # The manifest holds one row per (period, run): small, and joining on the
    # partition columns lets dynamic partition pruning skip stale runs.
    return data.join(current, [PERIOD, VERSION], "left_semi").drop(PERIOD, VERSION)


def backfill(
    spark: SparkSession,
    compute,
    path: str,
    start,
    end,
    time_col: str = "timestamp",
    period="1d",
    shift_us: int = 0,
    folders: bool = False,
) -> str:
    """Compute rows for ``[start, end)`` with ``compute(start, end)`` and write them per period."""
    rows = compute(start, end)
    s, e = tu.lit_ts(tu.instant_micros(start)), tu.lit_ts(tu.instant_micros(end))
    rows = rows.where((F.col(time_col) >= s) & (F.col(time_col) < e))
    return write_periods(spark, rows, path, time_col, start, end, period, shift_us, folders)


def write_snapshot(spark: SparkSession, rows: DataFrame, path: str) -> str:
    """Replace a whole table: one period holding every row, under a new version."""
    version = new_version()
    _write_version(rows.withColumn(PERIOD, F.lit("all")), path, version)
    spark.createDataFrame([("all", version)], f"{PERIOD} string, {VERSION} string").write.mode("append").parquet(f"{path}/manifest")
    return version
