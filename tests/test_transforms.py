"""The ways of writing a transformation give the same rows as the DataFrame views."""

from datetime import datetime

import pandas as pd

from tests.conftest import tables
from timefeat.functions import columns as fc
from timefeat.operators import tiles as tl
from timefeat.operators import transforms as tr
from timefeat.operators.aggregates import Agg
from timefeat.plans import ads, fraud
from timefeat.streaming import jobs as sj


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sql_transform_equals_dataframe_view(spark):
    users = fraud.users(spark, tables("sf0.01"))
    sql = """
        SELECT DISTINCT user_id, signup_timestamp,
          CASE substring(CAST(cc_num AS STRING), 1, 1)
            WHEN '4' THEN 'Visa' WHEN '5' THEN 'MasterCard' WHEN '6' THEN 'Discover' ELSE 'other' END AS credit_card_issuer
        FROM {users}
        WHERE signup_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND signup_timestamp < TIMESTAMP '2024-07-01 00:00:00'
    """
    assert _rows(tr.sql_transform(spark, sql, users=users)) == _rows(fraud.user_credit_card_issuer_history(users))


def test_pipeline_of_steps(spark):
    imps = ads.impressions(spark, tables("sf0.01"))

    def select_keywords(df, column):
        return df.select("auction_id", "timestamp", column).dropDuplicates(["auction_id", "timestamp"])

    def split_words(df, column, sep):
        return df.withColumn("keyword_list", fc.keyword_split(column) if sep == " " else None)

    def stats(df, word):
        import pyspark.sql.functions as F

        kw = F.col("content_keyword")
        return df.select(
            "auction_id", "timestamp",
            F.when(kw.isNotNull(), F.col("keyword_list")).alias("keyword_list"),
            F.when(kw.isNotNull(), F.size("keyword_list")).cast("int").alias("num_keywords"),
            F.when(kw.isNotNull(), F.array_contains("keyword_list", word)).alias("keyword_contains_bitcoin"),
        )

    got = tr.pipeline(imps, (select_keywords, "content_keyword"), (split_words, "content_keyword", " "), (stats, "bitcoin"))
    assert _rows(got) == _rows(ads.auction_keywords(imps))


def test_pandas_transform_per_key_and_per_partition(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k string, v double")

    def mean_per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "m": [pdf.v.mean()]})

    assert _rows(tr.pandas_transform(df, mean_per_key, "k string, m double", by=["k"])) == [("a", 2.0), ("b", 5.0)]

    def doubled(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(v=pdf.v * 2)

    assert _rows(tr.pandas_transform(df, doubled, "k string, v double")) == [("a", 2.0), ("a", 6.0), ("b", 10.0)]


def test_per_period_union_equals_one_windowed_job(spark):
    txns = fraud.transactions(spark, tables("sf0.01"))
    one = fraud.user_distinct_merchant_count_30d(txns, "2024-03-01", "2024-03-08")
    many = tr.per_period(lambda s, e: fraud.user_distinct_merchant_count_30d(txns, s, e), "2024-03-01", "2024-03-08")
    assert _rows(one) == _rows(many)


def test_features_in_range_reads_one_window_back(spark):
    t = datetime(2022, 5, 1)
    ev = spark.createDataFrame([("u", datetime(2022, 4, 30, 23, 30), 1.0), ("u", t, 2.0), ("u", datetime(2022, 5, 2), 4.0)], "k string, ts timestamp, v double")
    got = _rows(tl.features_in_range(ev, ["k"], "ts", "10m", [Agg("v", "sum", "1h")], "2022-05-01", "2022-05-02"))
    assert got == [("u", datetime(2022, 5, 1, 0, 10), 3.0)]


def test_stream_deduplication_is_off_for_an_empty_list(spark):
    df = spark.createDataFrame([("a", datetime(2024, 1, 1)), ("a", datetime(2024, 1, 1))], "k string, ts timestamp")
    assert sj.deduplicate(df, [], "ts").count() == 2
