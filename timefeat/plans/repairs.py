"""Published daily transaction counts, corrected for transactions that landed after publication.

A day's counts are published at its end from the transactions that have landed by then.
Later ones are missing from that day and from every following day they were still late for.
A repair compares the stored history with counts over all transactions and rewrites only
the days that are wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat import session
from timefeat import timeutil as tu
from timefeat.plans import fraud
from timefeat.session import utc_jobs
from timefeat.sinks import periods
from timefeat.sources import streams as st

KEY = ["user_id", "timestamp"]
DAYS = {a.feature_name("1d"): tu.micros(a.window) // tu.US_PER_DAY for a in fraud.COUNT_AGGS}


def missing_transaction_counts(txns: DataFrame) -> DataFrame:
    """Per user and publication time, the transactions of each window that had not landed by then.

    Only late transactions are expanded, each into the days it was late for and at most as
    many as the longest window. A row without a valid landing day counts as landed in time.
    """
    landed = F.concat("partition_0", F.lit("-"), "partition_1", F.lit("-"), "partition_2").try_cast("date")
    late = (
        txns.select("user_id", "transaction_id", tu.index_of(tu.ts_us("timestamp"), tu.US_PER_DAY).alias("day"), F.unix_date(landed).alias("landed"))
        .where("user_id is not null and landed > day")
    )
    late = fraud.unique_transactions(late).groupBy("user_id", "day", "landed").agg(F.count("*").alias("n"))
    last = F.least(F.col("landed").cast("long"), F.col("day") + max(DAYS.values()))
    missed = late.withColumn("published", F.explode(F.sequence(F.col("day") + 1, last)))
    counts = [
        F.sum(F.when(F.col("published") - F.col("day") <= days, F.col("n")).otherwise(0)).alias(f"missing_{name}") for name, days in DAYS.items()
    ]
    found = missed.groupBy("user_id", "published").agg(*counts)
    return found.withColumn("timestamp", tu.us_ts(F.col("published") * tu.US_PER_DAY)).drop("published")


def published_transaction_counts(txns: DataFrame) -> DataFrame:
    """The daily counts as they were published; a user without a landed transaction that day has no row."""
    both = fraud.user_transaction_counts(txns).join(missing_transaction_counts(txns), KEY, "left")
    counts = [(F.col(name) - F.coalesce(F.col(f"missing_{name}"), F.lit(0))).alias(name) for name in DAYS]
    return both.select(*KEY, *counts).where(F.col(min(DAYS, key=DAYS.get)) > 0)


def repair_transaction_counts(spark: SparkSession, txns: DataFrame, table: str) -> DataFrame:
    """Correct the stored history at ``table`` in place; returns each corrected row beside what was stored.

    Days without a wrong row keep their stored version. Once repaired, a history gives no rows.
    """
    stored = periods.read_periods(spark, table).select(*KEY, *[F.col(name).alias(f"published_{name}") for name in DAYS])
    path = session.run_dir(spark, "transaction_counts_compared")
    fraud.user_transaction_counts(txns).join(stored, KEY, "left").write.parquet(path)
    compared = spark.read.parquet(path)
    same = F.lit(True)
    for name in DAYS:
        same = same & F.col(name).eqNullSafe(F.col(f"published_{name}"))
    wrong = compared.where(~same)
    days = wrong.select("timestamp").distinct()
    periods.write_periods_of(spark, compared.select(*KEY, *DAYS).join(days, "timestamp", "left_semi"), table, "timestamp")
    return wrong


def late_transaction_repair_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Daily transaction counts that late transactions made wrong, corrected in the stored history.

    ``table`` names the stored history. Without one, or where none is stored yet, the history
    is first written as it was published.
    """
    txns = fraud.transactions(spark, folder)
    table = table or session.run_dir(spark, "transaction_counts_published")
    if not st.is_dir(spark, f"{table}/manifest"):
        periods.write_periods_of(spark, published_transaction_counts(txns), table, "timestamp")
    return repair_transaction_counts(spark, txns, table)


utc_jobs(globals())
