"""Ad-serving feature views over impressions, click pushes and auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat import session
from timefeat.session import utc_jobs
from timefeat import timeutil as tu
from timefeat.functions import columns as fc
from timefeat.operators import asof, periodic
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg
from timefeat.operators.continuous import continuous_features
from timefeat.sinks import periods
from timefeat.sources import tables as tb

HOURLY_WINDOWS = ["1h", "1d", "3d"]
IMPRESSION_AGGS = [Agg("impression", "count", w) for w in HOURLY_WINDOWS]
CLICK_COUNT_AGGS = [Agg("clicked", "count", w) for w in HOURLY_WINDOWS]
CLICK_SUM_AGGS = [Agg("clicked", "sum", w) for w in HOURLY_WINDOWS]
RUN_START = "2024-01-01"
RUN_END = "2024-07-01"


def impressions(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read(spark, folder, "ad_impressions")


def impression_events(imps: DataFrame) -> DataFrame:
    """Impressions keyed by ad user, with a constant to count them by."""
    return imps.select(
        F.col("user_uuid").alias("user_id"), "ad_id", "timestamp", "clicked", "auction_id", F.lit(1).alias("impression")
    )


# ---------------------------------------------------------------- hourly tile views
def user_impression_counts_tiles(events: DataFrame) -> DataFrame:
    return tl.tile_table(events, ["user_id"], "timestamp", "1h", IMPRESSION_AGGS)


def user_ad_impression_counts_tiles(events: DataFrame) -> DataFrame:
    return tl.tile_table(events, ["user_id", "ad_id"], "timestamp", "1h", IMPRESSION_AGGS)


def user_click_counts_tiles(events: DataFrame) -> DataFrame:
    return tl.tile_table(events, ["user_id"], "timestamp", "1h", CLICK_COUNT_AGGS)


def user_click_sum_tiles(events: DataFrame) -> DataFrame:
    return tl.tile_table(events, ["user_id"], "timestamp", "1h", CLICK_SUM_AGGS)


def user_impression_counts(imps: DataFrame) -> DataFrame:
    """Impressions per ad user over 1 hour, 1 day and 3 days, hourly."""
    return tl.features_from_tiles(user_impression_counts_tiles(impression_events(imps)), ["user_id"], "1h", IMPRESSION_AGGS)


def user_ad_impression_counts(imps: DataFrame) -> DataFrame:
    """Impressions per (ad user, ad) over 1 hour, 1 day and 3 days, hourly."""
    return tl.features_from_tiles(
        user_ad_impression_counts_tiles(impression_events(imps)), ["user_id", "ad_id"], "1h", IMPRESSION_AGGS
    )


def user_click_counts(imps: DataFrame) -> DataFrame:
    """Declared click count: non-null click values (zeros included) per ad user, hourly."""
    return tl.features_from_tiles(user_click_counts_tiles(impression_events(imps)), ["user_id"], "1h", CLICK_COUNT_AGGS)


def user_click_sum(imps: DataFrame) -> DataFrame:
    """Number of clicks (sum of click values) per ad user over 1 hour, 1 day and 3 days, hourly."""
    return tl.features_from_tiles(user_click_sum_tiles(impression_events(imps)), ["user_id"], "1h", CLICK_SUM_AGGS)


# ---------------------------------------------------------------- auctions
def auction_keywords(imps: DataFrame) -> DataFrame:
    """Keyword list, its length and whether it holds 'bitcoin', per auction."""
    a = imps.select("auction_id", "timestamp", "content_keyword").dropDuplicates(["auction_id", "timestamp"])
    kw = F.col("content_keyword")
    words = fc.keyword_split(kw)
    return a.select(
        "auction_id", "timestamp",
        F.when(kw.isNotNull(), words).alias("keyword_list"),
        F.when(kw.isNotNull(), F.size(words)).cast("int").alias("num_keywords"),
        F.when(kw.isNotNull(), F.array_contains(words, "bitcoin")).alias("keyword_contains_bitcoin"),
    )


# ---------------------------------------------------------------- periodic distinct ads
def user_distinct_ad_count_7d(imps: DataFrame, start=RUN_START, end=RUN_END, runs: DataFrame | None = None) -> DataFrame:
    """Exact distinct ads per ad user for each daily run over the trailing 7 days, or for *runs* among them."""
    ev = imps.select(F.col("user_uuid").alias("user_id"), "ad_id", "timestamp")
    return periodic.exact_distinct(ev, "user_id", "ad_id", "timestamp", 7, start, end, name="distinct_ad_count", runs=runs)


def user_distinct_ad_count_7d_approx(imps: DataFrame, start=RUN_START, end=RUN_END) -> DataFrame:
    """Approximate distinct ads per ad user for each daily run over the trailing 7 days."""
    ev = imps.select(F.col("user_uuid").alias("user_id"), "ad_id", "timestamp")
    return periodic.approx_distinct(ev, "user_id", "ad_id", "timestamp", 7, start, end, name="distinct_ad_count")


# ---------------------------------------------------------------- continuous counts
def content_keyword_click_counts(imps: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per impression, click values of its keyword over the minute and five minutes ending then.

    ``carry`` names extra input columns (such as a row id) kept on the output.
    """
    ev = imps.where(F.col("content_keyword").isNotNull()).select(
        *carry, "content_keyword", "timestamp", "auction_id", "ad_id", fc.absolute_int("clicked").alias("clicked")
    )
    aggs = [Agg("clicked", "count", "1m"), Agg("clicked", "count", "5m")]
    f = continuous_features(ev, ["content_keyword"], "timestamp", aggs)
    return f.drop("clicked")


def user_click_counts_pushed(pushes: DataFrame) -> DataFrame:
    """Per pushed click event, the user's click values over the hour, day and three days ending then."""
    ev = pushes.select("user_id", "timestamp", "clicked")
    return continuous_features(ev, ["user_id"], "timestamp", [Agg("clicked", "count", w) for w in HOURLY_WINDOWS])


def keyword_clicks_latest(pushes: DataFrame) -> DataFrame:
    """Latest pushed click value per keyword by event time; on ties the greatest click wins."""
    p = pushes.where(F.col("content_keyword").isNotNull() & F.col("timestamp").isNotNull())
    best = p.groupBy("content_keyword").agg(F.max(F.struct("timestamp", "clicked")).alias("_b"))
    return best.select("content_keyword", "_b.timestamp", "_b.clicked")


def _per_impression(imps: DataFrame, keys: list[str], aggs: list[Agg]) -> DataFrame:
    ev = impression_events(imps)
    return continuous_features(ev.select(*keys, "timestamp", "auction_id", *{a.column for a in aggs}), keys, "timestamp", aggs)


CONTINUOUS_IMPRESSIONS = [Agg("impression", "count", w) for w in HOURLY_WINDOWS]
CONTINUOUS_CLICKS = [Agg("clicked", "count", w) for w in HOURLY_WINDOWS]


def user_impression_counts_continuous(imps: DataFrame) -> DataFrame:
    """Per impression, the user's impressions in the hour, day and three days ending then."""
    f = _per_impression(imps, ["user_id"], CONTINUOUS_IMPRESSIONS)
    return f.select("user_id", "timestamp", "auction_id", *[a.feature_name("continuous") for a in CONTINUOUS_IMPRESSIONS])


def user_ad_impression_counts_continuous(imps: DataFrame) -> DataFrame:
    """Per impression, the (user, ad) pair's impressions in the hour, day and three days ending then."""
    ev = impression_events(imps)
    f = continuous_features(ev.select("user_id", "ad_id", "timestamp", "auction_id", "impression"), ["user_id", "ad_id"], "timestamp", CONTINUOUS_IMPRESSIONS)
    return f.select("user_id", "ad_id", "timestamp", "auction_id", *[a.feature_name("continuous") for a in CONTINUOUS_IMPRESSIONS])


def user_click_counts_continuous(imps: DataFrame) -> DataFrame:
    """Per impression, the user's non-null click values in the hour, day and three days ending then."""
    f = _per_impression(imps, ["user_id"], CONTINUOUS_CLICKS)
    return f.select("user_id", "timestamp", "auction_id", *[a.feature_name("continuous") for a in CONTINUOUS_CLICKS])


# ---------------------------------------------------------------- training set
def ad_ctr_training_set(imps: DataFrame) -> DataFrame:
    """Every impression with its click label and point-in-time user and user-ad features.

    All three hourly views read the same impression events; each is looked
    up at ``floor(t, 1 hour)``. The daily distinct-ad count is the run of the
    previous day, published at that run's end and valid for one day.
    """
    ev = impression_events(imps)
    spine = imps.select("auction_id", F.col("user_uuid").alias("user_id"), "ad_id", "timestamp", "clicked")
    # The point-in-time join reads its spine twice, so it comes before the other features are on it.
    daily = user_distinct_ad_count_7d(imps, None, None, periodic.visible_runs(spine, "user_id", "1d"))
    s = asof.asof_join(
        spine, daily, ["user_id"], ["distinct_ad_count"],
        available=tu.ts_us("timestamp") + F.lit(1), ttl="1d", prefix="user_distinct_ad_count_7d",
    )
    # Both per-user hourly views read the same events at the same anchors:
    # one tile pass and one join serve them.
    per_user = {a: "user_click_counts" for a in CLICK_COUNT_AGGS}
    per_user.update({a: "user_impression_counts" for a in IMPRESSION_AGGS})
    user_aggs = CLICK_COUNT_AGGS + IMPRESSION_AGGS
    user_tiles = tl.tile_table(ev, ["user_id"], "timestamp", "1h", user_aggs)
    s = tl.lookup(s, user_tiles, ["user_id"], "1h", user_aggs, per_user, spine_is_events=True)
    s = tl.lookup(
        s, user_ad_impression_counts_tiles(ev), ["user_id", "ad_id"], "1h", IMPRESSION_AGGS, "user_ad_impression_counts", spine_is_events=True
    )
    distinct = "user_distinct_ad_count_7d__distinct_ad_count"
    return s.select(*[c for c in s.columns if c != distinct], distinct)


# ---------------------------------------------------------------- jobs over a tables folder
def auction_keywords_job(spark, folder):
    """Keyword list, its length and whether it holds 'bitcoin', per auction."""
    return auction_keywords(impressions(spark, folder))


def user_distinct_ad_count_7d_job(spark, folder, table=None, start=RUN_START, end=RUN_END):
    """Exact distinct ads per ad user for each daily run over 7 days; a rerun into *table* replaces its days."""
    table = table or session.run_dir(spark, "distinct_ads_7d")
    shown = impressions(spark, folder)
    periods.backfill(spark, lambda s, e: user_distinct_ad_count_7d(shown, s, e), table, start, end, folders=True)
    return periods.read_periods(spark, table)


def user_distinct_ad_count_7d_approx_job(spark, folder):
    """Approximate distinct ads per ad user for each daily run over 7 days."""
    return user_distinct_ad_count_7d_approx(impressions(spark, folder))


def user_impression_counts_continuous_job(spark, folder):
    """Per impression, the ad user's impressions in the hour, day and three days ending then."""
    return user_impression_counts_continuous(impressions(spark, folder))


def user_ad_impression_counts_continuous_job(spark, folder):
    """Per impression, the (ad user, ad) pair's impressions in the hour, day and three days ending then."""
    return user_ad_impression_counts_continuous(impressions(spark, folder))


def user_click_counts_continuous_job(spark, folder):
    """Per impression, the ad user's non-null click values in the hour, day and three days ending then."""
    return user_click_counts_continuous(impressions(spark, folder))


def ad_ctr_training_set_job(spark, folder):
    """Every impression with its click label and point-in-time user and user-ad features."""
    return ad_ctr_training_set(impressions(spark, folder))


utc_jobs(globals())
