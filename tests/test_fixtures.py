"""Small hand-made inputs with known expected feature values."""

import math
from datetime import datetime


from timefeat.functions import columns as fc
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg
from timefeat.plans import fraud, streams

USERS = "user_id string, signup_timestamp timestamp, cc_num long, lat double, long double, dob string"


def _users(spark):
    t = datetime(2022, 5, 1)
    return spark.createDataFrame(
        [("user_1", t, 1 * 10**15, 1.0, 1.0, None), ("user_2", t, 4 * 10**15, 1.0, 1.0, None),
         ("user_3", t, 5 * 10**15, 1.0, 1.0, None), ("user_4", t, 6 * 10**15, 1.0, 1.0, None)],
        USERS,
    )


def test_card_issuer_over_a_range(spark):
    out = fraud.user_credit_card_issuer_history(_users(spark), "2022-05-01", "2022-05-02")
    got = {r.user_id: (r.signup_timestamp, r.credit_card_issuer) for r in out.collect()}
    assert got == {
        "user_1": (datetime(2022, 5, 1), "other"), "user_2": (datetime(2022, 5, 1), "Visa"),
        "user_3": (datetime(2022, 5, 1), "MasterCard"), "user_4": (datetime(2022, 5, 1), "Discover"),
    }


def test_point_in_time_issuer_lookup(spark):
    spine = spark.createDataFrame(
        [("user_1", datetime(2022, 5, 1)), ("user_1", datetime(2022, 5, 2)), ("user_2", datetime(2022, 6, 1)),
         ("user_not_found", datetime(2022, 6, 1))],
        "user_id string, timestamp timestamp",
    )
    out = fraud.with_credit_card_issuer(spine, _users(spark))
    got = sorted((r.user_id, r.timestamp, r.user_credit_card_issuer__credit_card_issuer) for r in out.collect())
    assert got == [
        ("user_1", datetime(2022, 5, 1), None), ("user_1", datetime(2022, 5, 2), "other"),
        ("user_2", datetime(2022, 6, 1), "Visa"), ("user_not_found", datetime(2022, 6, 1), None),
    ]


def test_distinct_merchants_over_30_days(spark):
    tx = spark.createDataFrame(
        [("user_1", "merchant_1", datetime(2022, 4, 10)), ("user_1", "merchant_2", datetime(2022, 4, 25)),
         ("user_2", "merchant_1", datetime(2022, 5, 1))],
        "user_id string, merchant string, timestamp timestamp",
    )
    out = fraud.user_distinct_merchant_count_30d(tx, "2022-05-01", "2022-05-02")
    got = sorted((r.user_id, r.timestamp, r.distinct_merchant_transaction_count_30d) for r in out.collect())
    end = datetime(2022, 5, 1, 23, 59, 59, 999999)
    assert got == [("user_1", end, 2), ("user_2", end, 1)]


def test_recent_distinct_amounts(spark):
    t = datetime(2022, 5, 1)
    ev = spark.createDataFrame(
        [("user_1", t, 100), ("user_1", t, 200), ("user_1", t, 300), ("user_2", t, 400)],
        "user_id string, timestamp timestamp, amt int",
    )
    out = tl.tile_features(streams.amount_text(ev), ["user_id"], "timestamp", "10m", streams.RECENT)
    got = sorted((r.user_id, r.timestamp, r.amt_last_distinct_10_1h_10m) for r in out.collect())
    assert got == [("user_1", datetime(2022, 5, 1, 0, 10), ["100", "200", "300"]), ("user_2", datetime(2022, 5, 1, 0, 10), ["400"])]


def test_age_in_days(spark):
    df = spark.createDataFrame([("2021-05-14T00:00:00.000+00:00", "1992-12-05")], "request_time string, dob string")
    out = df.select(fc.age_in_days(fc.local_datetime("request_time"), fc.iso_date("dob")).alias("age"))
    assert out.first().age == 10387


def test_cosine_similarity(spark):
    df = spark.createDataFrame([([1.0, 1.0, 0.0], [0.0, 1.0, 1.0])], "a array<double>, b array<double>")
    assert math.isclose(df.select(fc.cosine_similarity("a", "b").alias("c")).first().c, 0.5)


def test_cosine_edge_cases(spark):
    df = spark.createDataFrame(
        [(None, [1.0]), ([0.0, 0.0], [1.0, 2.0]), ([1.0], [1.0, 2.0]), ([2.0, 0.0], [3.0, 0.0])],
        "a array<double>, b array<double>",
    )
    got = [r.c for r in df.select(fc.cosine_similarity("a", "b").alias("c")).collect()]
    assert got[0] == -1.0 and got[1] is None and got[2] is None and math.isclose(got[3], 1.0)


def test_feature_names_follow_the_naming_rule():
    assert Agg("amt", "sum", "72h").feature_name("1h") == "amt_sum_3d_1h"
    assert Agg("amt", "approx_percentile", "30d").feature_name("1d") == "amt_approx_percentile_p50_30d_1d"
    assert Agg("amt", "last_distinct", "1h", n=10).feature_name("10m") == "amt_last_distinct_10_1h_10m"
    assert Agg("amt", "last", "1h", n=2).feature_name("5m") == "amt_last_2_1h_5m"
    assert Agg("amt", "max", None).feature_name("1d") == "amt_max_lifetime_1d"


def test_haversine_nulls_stay_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0), (0.0, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    got = [r.d for r in df.select(fc.haversine_km("a", "b", "c", "d").alias("d")).collect()]
    assert got == [None, 0.0]


def test_parse_boolean_takes_exact_spellings(spark):
    df = spark.createDataFrame([("True",), ("False",), ("true",), ("1",), ("",), (None,)], "s string")
    assert [r.b for r in df.select(fc.parse_boolean("s").alias("b")).collect()] == [True, False, None, None, None, None]


def test_keyword_split_keeps_empty_words(spark):
    df = spark.createDataFrame([("a  b",), (" a",), ("",)], "s string")
    assert [r.w for r in df.select(fc.keyword_split("s").alias("w")).collect()] == [["a", "", "b"], ["", "a"], [""]]


def test_decimal_text(spark):
    df = spark.createDataFrame([(100.0,), (12.5,), (1e7,), (-0.0001,), (None,)], "x double")
    assert [r.t for r in df.select(fc.decimal_text("x").alias("t")).collect()] == ["100.0", "12.5", "10000000.0", "-0.0001", None]


def test_weekend_flag_is_utc_and_zone_independent(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 6, 23, 59),), (datetime(2024, 1, 8, 0, 0),), (datetime(2024, 1, 7, 12),)], "t timestamp")
    assert [r.w for r in df.select(fc.is_weekend("t").alias("w")).collect()] == [1, 0, 1]
