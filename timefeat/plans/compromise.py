"""Merchants whose customers suffer card fraud elsewhere soon after: a sign that card data was stolen there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timefeat import timeutil as tu
from timefeat.plans import fraud
from timefeat.session import utc_jobs

DAYS = 30
DAY = tu.micros("1d")


def _later_frauds(frauds: DataFrame, days: int) -> DataFrame:
    """The frauds (user_id, day, us, merchant) of later days that can matter to a user's transactions of a day.

    Seen from an earlier day, only a day's first frauds at two different merchants count: whatever the merchant
    of the transaction, one of them is the day's first fraud elsewhere.
    """
    firsts = frauds.groupBy("user_id", "day", "merchant").agg(F.min("us").alias("us"))
    place = F.row_number().over(Window.partitionBy("user_id", "day").orderBy("us", "merchant"))
    firsts = firsts.withColumn("_n", place).where(F.col("_n") <= 2)
    return firsts.select("user_id", F.explode(F.sequence(F.col("day") - days, F.col("day") - 1)).alias("day"), "us", "merchant")


def followed_by_fraud_elsewhere(txns: DataFrame, days: int = DAYS) -> DataFrame:
    """Transactions (user_id, day, merchant) and whether the user had a fraud at another merchant within *days* after.

    The work is split by user and day, so a user with very many transactions is spread over tasks. Sorted from late to
    early, each row needs only the nearest fraud that came before it in that order, and the nearest one at another
    merchant than that: no window is gathered.
    """
    us = tu.ts_us("timestamp")
    rows = txns.select("user_id", tu.index_of(us, DAY).alias("day"), us.alias("us"), "merchant", "is_fraud")
    frauds = rows.where((F.col("is_fraud") == 1) & F.col("user_id").isNotNull()).drop("is_fraud").distinct()
    frauds = frauds.unionByName(_later_frauds(frauds, days)).withColumn("back", -F.col("us"))
    part = Window.partitionBy("user_id", "day")
    order = part.orderBy("back", "merchant")
    changed = F.lag("merchant").over(order) != F.col("merchant")
    frauds = frauds.withColumn("_before", F.when(changed, F.lag("back").over(order)))
    other = F.last("_before", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    frauds = frauds.select("user_id", "day", "back", F.lit(None).cast("string").alias("merchant"), F.struct("back", "merchant", other.alias("other")).alias("fraud"))
    both = rows.select("user_id", "day", (-F.col("us")).alias("back"), "merchant").unionByName(frauds, allowMissingColumns=True)
    later = part.orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("next", F.max("fraud").over(later)).where(F.col("fraud").isNull())
    elsewhere = F.when(F.col("next.merchant") != F.col("merchant"), F.col("next.back")).otherwise(F.col("next.other"))
    return both.select("user_id", "day", "merchant", F.coalesce(elsewhere >= F.col("back") - days * DAY, F.lit(False)).alias("defrauded"))


def compromised_merchants(txns: DataFrame, days: int = DAYS) -> DataFrame:
    """Per merchant and day, the customers, and those with a fraud at another merchant within *days* after they bought there.

    Repeated transaction ids count once. Rows without merchant or time are left out; those without user make a day
    appear, but are no customer. A missing fraud label is no fraud.
    """
    known = fraud.unique_transactions(txns).where(F.col("merchant").isNotNull() & F.col("timestamp").isNotNull())
    seen = followed_by_fraud_elsewhere(known, days).groupBy("merchant", "day", "user_id").agg(F.max("defrauded").alias("defrauded"))
    counts = seen.groupBy("merchant", "day").agg(
        F.count("user_id").alias("customer_count"), F.count_if(F.col("defrauded") & F.col("user_id").isNotNull()).alias("defrauded_count")
    )
    return counts.withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def compromised_merchants_job(spark, folder):
    """Customers per merchant and day, and how many of them were defrauded elsewhere within 30 days."""
    return compromised_merchants(fraud.transactions(spark, folder))


utc_jobs(globals())
