"""Payment-fraud feature views over card transactions and card holders.

Batch views produce one row per key and daily tile end ``T = D + 1 day``
for every UTC day ``D`` with an event, with trailing windows ``[T - W, T)``.
Lookups attach the value published by a daily batch job as of each payment
request (see ``operators.asof``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat import session
from timefeat import timeutil as tu
from timefeat.session import utc_jobs
from timefeat.sinks import periods
from timefeat.functions import columns as fc
from timefeat.operators import asof
from timefeat.operators import periodic
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg
from timefeat.sources import tables as tb

# The 14 purchase categories of the per-category features.
CATEGORIES = [
    "gas_transport", "home", "kids_pets", "shopping_pos", "grocery_pos", "shopping_net", "food_dining",
    "entertainment", "personal_care", "health_fitness", "misc_pos", "misc_net", "travel", "grocery_net",
]
LIFETIME_START = "2000-01-01"
# Days of one user that a task takes together, at one row a day. Rows near the end of such a block are copied into the next one.
DAYS_TOGETHER = 3660
COUNT_WINDOWS = ["1d", "30d", "90d"]


# ---------------------------------------------------------------- inputs
def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read(spark, folder, "card_transactions")


def users(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read(spark, folder, "fraud_users")


def payment_requests(spark: SparkSession, folder: str, kinds=("payment",)) -> DataFrame:
    return tb.read(spark, folder, "scoring_requests").where(F.col("kind").isin(*kinds))


def unique_transactions(txns: DataFrame) -> DataFrame:
    """Transactions with each transaction_id once."""
    return tb.dedupe_by(txns, "transaction_id")


def _counted(txns: DataFrame, deduplicated: bool = False) -> DataFrame:
    t = txns if deduplicated else unique_transactions(txns)
    return t.withColumn("transaction", F.lit(1))


# ---------------------------------------------------------------- daily aggregate views
COUNT_AGGS = [Agg("transaction", "count", w) for w in COUNT_WINDOWS]


def user_transaction_counts_tiles(txns: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Daily partials shared by the 1, 30 and 90 day transaction counts."""
    ev = _counted(txns, deduplicated).select("user_id", "timestamp", "transaction")
    return tl.tile_table(ev, ["user_id"], "timestamp", "1d", COUNT_AGGS)


def user_transaction_counts(txns: DataFrame) -> DataFrame:
    """Transactions per user over trailing 1, 30 and 90 days, daily."""
    return tl.features_from_tiles(user_transaction_counts_tiles(txns), ["user_id"], "1d", COUNT_AGGS)


def merchant_fraud_rate(txns: DataFrame) -> DataFrame:
    """Mean of is_fraud per merchant over trailing 1, 30 and 90 days, daily."""
    aggs = [Agg("is_fraud", "mean", w) for w in COUNT_WINDOWS]
    return tl.tile_features(unique_transactions(txns), ["merchant"], "timestamp", "1d", aggs)


def user_approx_distinct_merchant_count_30d(txns: DataFrame) -> DataFrame:
    """Approximate distinct merchants per user over 30 days, daily (HLL tiles).

    Repeated rows cannot change a distinct estimate, so no deduplication pass is needed.
    """
    aggs = [Agg("merchant", "approx_count_distinct", "30d")]
    return tl.tile_features(txns, ["user_id"], "timestamp", "1d", aggs)


def user_median_amount_30d(txns: DataFrame, precision: int = 1000) -> DataFrame:
    """Approximate median amount per user over 30 days, daily (KLL tiles)."""
    aggs = [Agg("amt", "approx_percentile", "30d", percentile=0.5, precision=precision)]
    return tl.tile_features(unique_transactions(txns), ["user_id"], "timestamp", "1d", aggs)


def user_merchant_transaction_counts(txns: DataFrame) -> DataFrame:
    """Transactions per (user, merchant) over trailing 1, 30 and 90 days, daily."""
    return tl.tile_features(_counted(txns), ["user_id", "merchant"], "timestamp", "1d", COUNT_AGGS)


def user_transaction_sums_series(txns: DataFrame) -> DataFrame:
    """Seven daily amount sums per user, oldest first, ending with the current day."""
    series = [tl.Series("amt", "sum", "7d", "1d")]
    return tl.tile_features(unique_transactions(txns), ["user_id"], "timestamp", "1d", [], series)


def by_category_columns(txns: DataFrame) -> DataFrame:
    """One amount column per category, null for other categories (exact match)."""
    return txns.select(
        "user_id", "timestamp",
        *[F.when(F.col("category") == F.lit(c), F.col("amt")).alias(f"{c}_amt") for c in CATEGORIES],
    )


def user_aggregates_by_category(txns: DataFrame) -> DataFrame:
    """30-day sum and mean of amounts per user for each of the 14 categories, daily."""
    aggs = []
    for c in CATEGORIES:
        aggs += [Agg(f"{c}_amt", "sum", "30d"), Agg(f"{c}_amt", "mean", "30d")]
    events = by_category_columns(unique_transactions(txns))
    return tl.tile_features(events, ["user_id"], "timestamp", "1d", aggs, block_tiles=DAYS_TOGETHER)


def _weekend(txns: DataFrame) -> DataFrame:
    return unique_transactions(txns).select("user_id", "timestamp", fc.is_weekend("timestamp").alias("is_weekend"))


def user_weekend_transaction_count_30d(txns: DataFrame) -> DataFrame:
    """Count of the weekend flag over 30 days, as declared: every flagged transaction counts."""
    return tl.tile_features(_weekend(txns), ["user_id"], "timestamp", "1d", [Agg("is_weekend", "count", "30d")])


def user_weekend_transaction_sum_30d(txns: DataFrame) -> DataFrame:
    """Number of weekend transactions over 30 days."""
    f = tl.tile_features(_weekend(txns), ["user_id"], "timestamp", "1d", [Agg("is_weekend", "sum", "30d")])
    return f.withColumn("is_weekend_sum_30d_1d", F.coalesce(F.col("is_weekend_sum_30d_1d"), F.lit(0)).cast("long"))


LIFETIME_AGGS = [Agg("amt", "max", None), Agg("amt", "sum", None)]


def user_lifetime_amount(txns: DataFrame) -> DataFrame:
    """Max and total amount per user over all history since 2000-01-01, daily."""
    ev = tb.time_range(unique_transactions(txns), "timestamp", LIFETIME_START, None)
    return tl.tile_features(ev, ["user_id"], "timestamp", "1d", LIFETIME_AGGS, lifetime_start=LIFETIME_START)


def user_distinct_merchant_count_30d(txns: DataFrame, start="2024-01-01", end="2024-07-01", runs: DataFrame | None = None) -> DataFrame:
    """Exact distinct merchants per user for each daily run in ``[start, end)`` over 30 days, or for *runs* among them."""
    return periodic.exact_distinct(
        txns, "user_id", "merchant", "timestamp", 30, start, end, name="distinct_merchant_transaction_count_30d", runs=runs
    )


# ---------------------------------------------------------------- card holder attributes
def card_holders(users_df: DataFrame) -> DataFrame:
    """Card holder records with exact repeats collapsed."""
    return users_df.dropDuplicates()


def user_credit_card_issuer_history(users_df: DataFrame, start="2017-01-01", end="2024-07-01") -> DataFrame:
    """Card issuer of every card holder record whose signup falls in ``[start, end)``."""
    u = tb.time_range(card_holders(users_df), "signup_timestamp", start, end)
    return u.select("user_id", "signup_timestamp", fc.card_issuer("cc_num").alias("credit_card_issuer"))


def user_date_of_birth(users_df: DataFrame) -> DataFrame:
    """Birth date of every card holder record as an ISO string (null when unreadable)."""
    return card_holders(users_df).select(
        "user_id", "signup_timestamp", F.date_format(fc.iso_date("dob"), "yyyy-MM-dd").alias("user_date_of_birth")
    )


def user_home_location(users_df: DataFrame) -> DataFrame:
    """Home position of every card holder record, with declared types."""
    return card_holders(users_df).select(
        "user_id", "signup_timestamp", F.col("lat").cast("double").alias("lat"), F.col("long").cast("double").alias("long")
    )


def transaction_user_is_adult(txns: DataFrame, users_df: DataFrame) -> DataFrame:
    """Adult flag of the card holder for every transaction (one row per holder record).

    A plain equi-join: Spark broadcasts the holder table only when its
    measured size is under the broadcast threshold, and adaptive execution
    splits a hot user's partition otherwise.
    """
    t = unique_transactions(txns).select("transaction_id", "user_id", "timestamp")
    u = card_holders(users_df).select("user_id", "signup_timestamp", "dob")
    j = t.join(u, "user_id", "inner")
    return j.select(
        "transaction_id", "user_id", "timestamp", "signup_timestamp",
        fc.is_adult("timestamp", fc.iso_date("dob")).alias("user_is_adult"),
    )


# ---------------------------------------------------------------- lookups for a spine
def with_last_transaction_amount(spine: DataFrame, txns: DataFrame, spine_time: str = "timestamp") -> DataFrame:
    """Latest amount published by the daily batch by spine time; expires after 30 days."""
    return asof.asof_join(
        spine, txns, ["user_id"], ["amt"],
        available=asof.daily_available("timestamp"),
        order=[tu.ts_us("timestamp"), F.col("transaction_id")],
        ttl="30d", spine_time=spine_time, prefix="last_transaction_amount",
    )


def with_credit_card_issuer(spine: DataFrame, users_df: DataFrame, spine_time: str = "timestamp") -> DataFrame:
    """Issuer of the latest holder record published by the daily batch; 3650-day TTL."""
    u = users_df.withColumn("credit_card_issuer", fc.card_issuer("cc_num"))
    return asof.asof_join(
        spine, u, ["user_id"], ["credit_card_issuer"],
        available=asof.daily_available("signup_timestamp"),
        order=[tu.ts_us("signup_timestamp")],
        ttl="3650d", spine_time=spine_time, prefix="user_credit_card_issuer",
    )


def with_home_location(spine, users_df, spine_key="user_id", out=None, spine_time="timestamp"):
    """Home (lat, long) of the latest published holder record of ``spine_key``."""
    u = users_df.select("user_id", "signup_timestamp", F.col("lat").cast("double").alias("lat"), F.col("long").cast("double").alias("long"))
    return asof.asof_join(
        spine, u, ["user_id"], ["lat", "long"],
        available=asof.daily_available("signup_timestamp"),
        order=[tu.ts_us("signup_timestamp"), F.col("lat"), F.col("long")],
        ttl="3650d", spine_keys=[spine_key], spine_time=spine_time,
        out_names=out or {"lat": "user_home_location__lat", "long": "user_home_location__long"},
    )


def with_date_of_birth(spine, users_df, spine_time="timestamp"):
    u = users_df.withColumn("user_date_of_birth", F.date_format(fc.iso_date("dob"), "yyyy-MM-dd"))
    return asof.asof_join(
        spine, u, ["user_id"], ["user_date_of_birth"],
        available=asof.daily_available("signup_timestamp"),
        order=[tu.ts_us("signup_timestamp"), F.col("user_date_of_birth")],
        ttl="3650d", spine_time=spine_time, prefix="user_date_of_birth",
    )


def with_user_transaction_counts(spine: DataFrame, txns: DataFrame, spine_time: str = "timestamp", deduplicated: bool = False) -> DataFrame:
    """Transaction counts over the 1, 30 and 90 whole days before the spine row's day."""
    tiles = user_transaction_counts_tiles(txns, deduplicated)
    return tl.lookup(spine, tiles, ["user_id"], "1d", COUNT_AGGS, "user_transaction_counts", spine_time=spine_time)


def with_login_counts(spine: DataFrame, logins: DataFrame, spine_time: str = "timestamp") -> DataFrame:
    """Latest pushed login counts at spine time; rows expire after 7 days."""
    return asof.asof_join(
        spine, logins, ["user_id"], ["user_login_count_7d", "user_login_count_30d"],
        available=tu.ts_us("timestamp"),
        order=[tu.ts_us("timestamp"), F.col("user_login_count_7d"), F.col("user_login_count_30d")],
        ttl="7d", spine_time=spine_time, prefix="user_login_counts",
    )


# ---------------------------------------------------------------- jobs over a tables folder
def _spine(spark, folder, kinds=("payment",)):
    return payment_requests(spark, folder, kinds)


def user_transaction_counts_job(spark, folder):
    """Daily partials are written one period per day, then every window is read from them."""
    path = session.run_dir(spark, "transaction_count_tiles")
    tiles = user_transaction_counts_tiles(transactions(spark, folder))
    day = tu.US_PER_DAY
    stamped = tiles.withColumn("_day_end", tu.us_ts(F.col(tl.TILE) * F.lit(day)))
    periods.write_periods_of(spark, stamped, path, "_day_end", shift_us=-1)
    stored = periods.read_periods(spark, path).drop("_day_end")
    return tl.features_from_tiles(stored, ["user_id"], "1d", COUNT_AGGS)


def merchant_fraud_rate_job(spark, folder):
    """Mean of is_fraud per merchant over trailing 1, 30 and 90 days, daily."""
    return merchant_fraud_rate(transactions(spark, folder))


def user_approx_distinct_merchant_count_30d_job(spark, folder):
    """Approximate distinct merchants per user over 30 days, daily (HLL tiles)."""
    return user_approx_distinct_merchant_count_30d(transactions(spark, folder))


def user_median_amount_30d_job(spark, folder):
    """Approximate median amount per user over 30 days, daily (KLL tiles; an observed value)."""
    return user_median_amount_30d(transactions(spark, folder))


def user_merchant_transaction_counts_job(spark, folder):
    """Transactions per (user, merchant) over trailing 1, 30 and 90 days, daily."""
    return user_merchant_transaction_counts(transactions(spark, folder))


def user_transaction_sums_series_job(spark, folder):
    """Seven daily amount sums per user, oldest first, ending with the current day."""
    return user_transaction_sums_series(transactions(spark, folder))


def user_aggregates_by_category_job(spark, folder):
    """30-day sum and mean of amounts per user for each of the 14 purchase categories, daily."""
    return user_aggregates_by_category(transactions(spark, folder))


def user_weekend_transaction_count_30d_job(spark, folder):
    """Count of the weekend flag over 30 days, as declared (weekday transactions count too)."""
    return user_weekend_transaction_count_30d(transactions(spark, folder))


def user_weekend_transaction_sum_30d_job(spark, folder):
    """Number of weekend transactions per user over 30 days, daily."""
    return user_weekend_transaction_sum_30d(transactions(spark, folder))


def user_lifetime_amount_job(spark, folder):
    """Max and total amount per user over all history since 2000-01-01, daily."""
    return user_lifetime_amount(transactions(spark, folder))


def user_date_of_birth_job(spark, folder):
    """Birth date of every card holder record as an ISO string, stamped at signup."""
    return user_date_of_birth(users(spark, folder))


def user_home_location_job(spark, folder):
    """Home latitude and longitude of every card holder record, stamped at signup."""
    return user_home_location(users(spark, folder))


def transaction_user_is_adult_job(spark, folder):
    """Adult flag of the card holder on each transaction's UTC date."""
    return transaction_user_is_adult(transactions(spark, folder), users(spark, folder))


def last_transaction_amount_job(spark, folder):
    """For each payment request, the latest amount a daily batch had published by then; 30-day expiry."""
    spine = _spine(spark, folder).select("request_id", "user_id", "timestamp")
    return with_last_transaction_amount(spine, transactions(spark, folder))


def user_credit_card_issuer_job(spark, folder):
    """For each payment request, the card issuer of the latest published holder record; 3650-day expiry."""
    spine = _spine(spark, folder).select("request_id", "user_id", "timestamp")
    return with_credit_card_issuer(spine, users(spark, folder))


def user_transaction_counts_lookup_job(spark, folder):
    """For each payment request, the user's counts over the 1, 30 and 90 whole days before its day."""
    spine = _spine(spark, folder).select("request_id", "user_id", "timestamp")
    return with_user_transaction_counts(spine, transactions(spark, folder))


def user_login_counts_lookup_job(spark, folder):
    """For each payment request, the latest pushed login counts at request time; 7-day expiry."""
    spine = _spine(spark, folder).select("request_id", "user_id", "timestamp")
    return with_login_counts(spine, tb.read(spark, folder, "user_login_counts"))


utc_jobs(globals())
