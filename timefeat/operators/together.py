"""Which items occur together: exact counts of groups that two items share, and the best partners of each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one group that a task pairs with each other, on average.
CHUNK = 256
# Pairs of the lists that one task deals out, on average. They bound the memory of the tasks that count them, which the size of
# the lists does not.
TASK_PAIRS = 4_000_000
# Tasks that count, for each one that deals out lists: they see every pair in both orders, and hold it to count and to rank it.
COUNTING_TASKS = 6


def chunk_pairs(events: DataFrame, group: str, item: str, chunk: int = CHUNK) -> DataFrame:
    """Rows (group, left, right): lists of the group's distinct items, such that every two items meet in one row.

    A group of up to *chunk* items is one row with equal lists. The items of a longer one are dealt into chunks, and every two
    chunks meet in a row of their own, so that the pairs of one long group are spread over many tasks.
    """
    items = events.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(group, item).distinct()
    long = items.groupBy(group).count().where(F.col("count") > chunk)
    long = long.select(group, F.ceil(F.col("count") / chunk).cast("int").alias("_chunks"))
    dealt = items.join(long, group, "left").withColumn("_chunks", F.coalesce("_chunks", F.lit(1)))
    lists = (
        dealt.withColumn("_chunk", F.pmod(F.xxhash64(item), F.col("_chunks")).cast("int"))
        .groupBy(group, "_chunks", "_chunk").agg(F.collect_list(item).alias("_items"))
    )
    short = lists.where("_chunks = 1").select(group, F.col("_items").alias("left"), F.col("_items").alias("right"))
    partners = lists.where("_chunks > 1").withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    met = partners.groupBy(group, F.least("_chunk", "_other").alias("_a"), F.greatest("_chunk", "_other").alias("_b")).agg(
        F.max(F.when(F.col("_chunk") == F.least("_chunk", "_other"), F.col("_items"))).alias("left"),
        F.max(F.when(F.col("_chunk") == F.greatest("_chunk", "_other"), F.col("_items"))).alias("right"),
    )
    return short.unionByName(met.where("left is not null and right is not null").select(group, "left", "right"))


def pair_tasks(events: DataFrame, group: str, item: str, task_pairs: int = TASK_PAIRS) -> tuple[int, int]:
    """Number of tasks over which to spread the pairs of all groups, and over how many of them those of any one item."""
    items = events.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(group, item).distinct()
    met = items.select(item, F.count("*").over(Window.partitionBy(group)).cast("double").alias("_n")).groupBy(item).agg(F.sum("_n").alias("_n"))
    both_ways, most = met.agg(F.coalesce(F.sum("_n"), F.lit(0.0)), F.coalesce(F.max("_n"), F.lit(0.0))).first()
    return int(both_ways / 2 // task_pairs) + 1, int(most * COUNTING_TASKS // (2 * task_pairs)) + 1


def shared_groups(events: DataFrame, group: str, item: str, chunk: int = CHUNK, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Rows (a, b, n) for every two different items, in both orders: the number of groups that hold both.

    An item goes to its task together with the list of items it meets, and the task counts the pairs whole: lists take far less
    room on the way than their pairs. The groups are counted first, to deal their pairs to enough tasks, and those of a very
    popular item to several, by partner.
    """
    tasks, parts = pair_tasks(events, group, item, task_pairs)
    tasks = max(tasks, events.sparkSession.sparkContext.defaultParallelism)
    lists = chunk_pairs(events, group, item, chunk).repartition(tasks)
    # Equal lists hold every pair in both orders; the chunks of different lists have no item in common.
    there, back = F.struct("left", "right"), F.struct(F.col("right").alias("left"), F.col("left").alias("right"))
    ways = lists.select(F.explode(F.when(F.col("left") == F.col("right"), F.array(there)).otherwise(F.array(there, back))).alias("_w")).select("_w.*")
    task_of = ["a"]
    if parts > 1:
        task_of = ["a", "_part"]
        ways = ways.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        ways = ways.withColumn("right", F.filter("right", lambda b: F.pmod(F.xxhash64(b), F.lit(parts)) == F.col("_part"))).where(F.size("right") > 0)
    met = ways.withColumn("a", F.explode("left")).select(*task_of, "right").repartition(COUNTING_TASKS * tasks, *task_of)
    pairs = met.select(*task_of, F.explode("right").alias("b")).where(F.col("a") != F.col("b"))
    return pairs.groupBy(*task_of, "b").agg(F.count("*").alias("n")).select("a", "b", "n")


def best_partners(
    events: DataFrame, group: str, item: str, k: int, partner: str, count: str, chunk: int = CHUNK, task_pairs: int = TASK_PAIRS
) -> DataFrame:
    """For each item the *k* others that share the most groups with it; of equal ones the smallest.

    Returns (item, rank, partner, count). The task that counts an item's pairs also ranks them. Where a very popular item has
    several tasks, each ranks its own partners first and passes on *k* at most.
    """
    ways = shared_groups(events, group, item, chunk, task_pairs).select(F.col("a").alias(item), F.col("b").alias(partner), F.col("n").alias(count))
    order = Window.partitionBy(item).orderBy(F.col(count).desc(), partner)
    return ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(item, "rank", partner, count)
