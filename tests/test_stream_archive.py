"""The archive of a stream holds every event once, whatever order and batches the events come in."""

import os
import random
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from timefeat.plans import streams
from timefeat.sources import tables as tb
from tests.conftest import tables

SCHEMA = "id string, key string, value int, timestamp timestamp, datestr string"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_events():
    """Made-up events over ten days; a third of them is sent two or three times, under new ids."""
    draw = random.Random(3)
    events = [(draw.choice(["a", "b", None]), draw.choice([1, 2, None]), START + timedelta(hours=draw.randint(0, 240))) for _ in range(120)]
    sent = events + draw.choices(events, k=60)
    draw.shuffle(sent)
    return [(str(i), k, v, t, t.strftime("%Y-%m-%d")) for i, (k, v, t) in enumerate(sent)]


def once(spark, rows):
    return Counter((r.key, r.value, r.timestamp) for r in spark.createDataFrame(rows, SCHEMA).select("key", "value", "timestamp").distinct().collect())


def test_time_range_reads_only_its_dates(spark):
    day = lambda n: f"2024-07-0{n}"
    found = streams.impression_stream_archive_job(spark, tables("sf0.01"), start=day(1), end=day(2))
    assert {f.split("datestr=")[1][:10] for f in found.inputFiles()} == {day(1)}
    assert 0 < found.count() == found.where((F.col("timestamp") >= day(1)) & (F.col("timestamp") < day(2))).count()


def test_catalog_table_with_its_own_time_column(spark, scratch):
    rows = spark.range(5).select(F.timestamp_seconds(F.col("id") * 86400).alias("at"), F.date_format(F.timestamp_seconds(F.col("id") * 86400), "yyyy-MM-dd").alias("day"))
    name = f"t_{uuid.uuid4().hex}"
    rows.write.partitionBy("day").saveAsTable(name, path=f"{scratch}/table")
    found = tb.catalog_table(spark, name, time_col="at", start="1970-01-02", end="1970-01-03", date_col="day")
    assert len(found.inputFiles()) == found.count() == 1
    assert tb.catalog_table(spark, name, time_col="at", start="1970-01-02").count() == 4
    spark.sql(f"DROP TABLE {name}")
