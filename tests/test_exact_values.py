"""Sums beside large amounts, amount text, and payloads with text after the object. All rows are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from timefeat.functions.columns import decimal_text
from timefeat.operators.aggregates import Agg
from timefeat.operators.tiles import tile_features
from timefeat.sources.streams import finite_double, json_object

T0 = datetime(2024, 5, 1, 10, 5)


def test_amount_text(spark):
    texts = {1e30: "1" + "0" * 30 + ".0", 1e-13: "0.0000000000001", -2.5e-7: "-0.00000025", 100.0: "100.0", 123456789.125: "123456789.125", 0.0: "0.0"}
    rows = spark.createDataFrame([(x,) for x in texts], "x double")
    assert {r[0]: r[1] for r in rows.select("x", decimal_text("x")).collect()} == texts


def test_payload_is_one_object(spark):
    payloads = {'{"a":"12.5f"}': True, '{"a":"1e3"}': True, '{"a":"1"} more': False, '{"a":"1"},{"a":"2"}': False, '{"a":': False, "[{}]": False}
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").select("p", json_object(F.col("p"), ["a"]).alias("j"))
    found = {r.p: (r.j is not None, r.v) for r in rows.withColumn("v", finite_double(F.col("j.a"))).collect()}
    assert {p: ok for p, (ok, _) in found.items()} == payloads
    assert found['{"a":"12.5f"}'][1] is None and found['{"a":"1e3"}'][1] == 1000.0
