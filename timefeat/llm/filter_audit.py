"""How the filters of a corpus interact: what each one removes in every order of application.

Documents are counted by the set of filters that they fail. From these counts follows how
many documents each coalition of filters removes together. A filter's step in an order is
the difference between two coalitions, and its Shapley value the difference between two
potentials (Hart and Mas-Colell), so no order is ever applied to the documents.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.text import WORD, stored
from timefeat.sources import tables

COPIES = "E"

# Parts whose orders are written at a time.
_PARTS = 200


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: few words, few distinct words, many capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Rows (part, failed, documents, good, toxic): documents by the set of filters that they fail.

    Bit k of *failed* stands for filter k; the last filter rejects copies of earlier documents.
    Every text is first counted as a copy, then the earliest one of each group of equal texts
    is moved to the originals: groups of any size are only added up, never gathered.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    filters = list(text_filters(text).values())
    failed = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(filters)), F.lit(0))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    facts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), failed.alias("failed"), F.sha2(text, 256).alias("same")
    ).join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    facts = stored(facts, "filter-failures")
    fact = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "failed", "good", "toxic")
    first = facts.groupBy("same").agg(F.min(fact).alias("first")).select("first.*")
    copy = 1 << len(filters)
    columns = lambda df, bit, n: df.select("part", (F.col("failed") + bit).alias("failed"), "good", "toxic", F.lit(n).alias("n"))
    moved = columns(facts, copy, 1).unionByName(columns(first, copy, -1)).unionByName(columns(first, 0, 1))
    return moved.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def coalition_losses(counts: np.ndarray) -> np.ndarray:
    """From documents by failed set (last axis), those that each coalition of filters removes."""
    sets = np.arange(counts.shape[-1])
    return counts @ ((sets[:, None] & sets) != 0).astype(np.int64)


def shapley_sums(losses: np.ndarray, filters: int) -> np.ndarray:
    """What each filter removes, summed over all orders, from the losses of coalitions (last axis).

    The potential of a coalition is the mean of its loss plus the potentials without each member.
    It is kept times the factorial of the coalition's size, which makes it a whole number.
    """
    potential = np.zeros_like(losses)
    for s in range(1, losses.shape[-1]):
        members = [k for k in range(filters) if s >> k & 1]
        potential[..., s] = factorial(len(members) - 1) * losses[..., s] + sum(potential[..., s ^ 1 << k] for k in members)
    everyone = (1 << filters) - 1
    return np.stack([potential[..., everyone] - filters * potential[..., everyone ^ 1 << k] for k in range(filters)], -1)


ORDERS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def orders_of(counts: DataFrame, names: str) -> DataFrame:
    """Every order of the filters *names* (one letter each) and every step of it, for each part of *counts*."""
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    everyone = (1 << n) - 1
    spelled = np.repeat(["".join(names[k] for k in o) for o in orders], n)
    per_set = lambda c: F.array(*[F.sum(F.when(F.col("failed") == s, F.col(c)).otherwise(0)) for s in range(1 << n)])
    columns = ["documents", "good", "toxic"]
    parts = counts.groupBy("part").agg(*[per_set(c).alias(c) for c in columns])

    def run(batches):
        for batch in (whole.slice(i, _PARTS) for whole in batches for i in range(0, whole.num_rows, _PARTS)):
            by_set = [batch.column(c).flatten().to_numpy().reshape(-1, 1 << n) for c in columns]
            lost, good, toxic = map(coalition_losses, by_set)
            removed = lost[:, after] - lost[:, before]
            found = [
                by_set[0].sum(1)[:, None, None] - lost[:, after],
                removed,
                lost[:, 1 << orders] - removed,
                lost[:, [everyone]][:, :, None] - lost[:, everyone ^ (1 << orders)],
                good[:, after] - good[:, before],
                toxic[:, after] - toxic[:, before],
                shapley_sums(lost, n)[:, orders],
            ]
            m = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("part").take(pa.array(np.repeat(np.arange(m), orders.size))),
                    pa.array(np.tile(spelled, m).tolist(), pa.string()),
                    pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), m * len(orders))),
                    *[pa.array(x.ravel()) for x in found],
                ],
                names=[c.split()[0] for c in ORDERS.split(", ")],
            )

    return parts.mapInArrow(run, ORDERS)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each filter removes at each step of each of the 120 orders of five filters, per part of the corpus.

    Filters: A under 50 words; B under 65 distinct words in 100; C over 5 capitals (A-Z) in 100
    characters; D any of ``#$%&*|``; E a text equal to that of a document with a smaller id in any part.
    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley): documents
    left after the step, removed by it, failing its filter but removed before, and failing no other filter; removed ones
    labelled as good and as toxic; and what the filter removes in all orders together. A null text is empty, a null part is the empty string. Documents
    with null ids come after all others; of repeated rows one is the original. Documents
    without a label count as neither good nor toxic; of repeated labels any mark counts. An empty table gives no
    rows. Other columns are not read.
    """
    return orders_of(failure_counts(docs, labels, id_col, text_col, part_col), "ABCD" + COPIES)


def audit_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of five filters over all documents, for each source."""
    return audit_filters(tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"))
