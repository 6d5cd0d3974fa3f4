"""Quality rules for documents and for the hosts that they come from.

Each document is measured and held against simple rules. The failures are added up for
each host, the failure rates are shrunk towards the rate of all hosts with a beta prior
that is estimated from the hosts themselves, and the hosts' verdicts are joined back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.text import SPACES, map_texts, stored
from timefeat.sources import tables

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def words_of(text: str) -> list[str]:
    """Words between ASCII white space."""
    for c in SPACES[1:]:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text holds twice or more, the first one included."""
    if len(words) < 4:
        return 0
    index: dict[str, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    n = len(index)
    pairs = ids[:-1] * n + ids[1:]
    if n > 2_000_000:  # else the number of a window could pass 2^63
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, repeated lines, repeated words) of one text."""
    words = words_of(text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _start():
    return lambda texts: list(zip(*map(measure, texts))) or [()] * 5


def host_verdicts(measured: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Rows (host, host_documents, host_failure_rate, host_kept) from rows with *host* and *base_failed*.

    The beta prior's mean is the failure rate of all documents and its weight comes from
    the spread of the hosts' rates beyond what chance explains. A host with few documents
    thus stays near the common rate and is not rejected for a handful of failures.
    """
    hosts = measured.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("failed").alias("failed"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"),
        F.sum(F.col("failed").cast("double") * F.col("failed") / F.col("n")).alias("f2"),
    ).first()
    mean, weight = 0.5, 2.0
    if total.hosts:
        mean = (total.failed + 0.5) / (total.n + 1)
        spread = total.f2 - total.failed**2 / total.n - (total.hosts - 1) * mean * (1 - mean)
        between = max(0.0, spread / max(1e-9, total.n - total.n2 / total.n)) if total.hosts > 1 else 0.0
        weight = min(1e6, max(1.0, mean * (1 - mean) / max(between, 1e-12) - 1))
    rate = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select(
        "host", F.col("n").alias("host_documents"), rate.alias("host_failure_rate"), (rate <= max_failure_rate).alias("host_kept")
    )


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Measures and verdict for each document, one row for each input row.

    Returns (doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, host_failure_rate, kept). A document fails with fewer than 50 words or
    with more than half of its words in repeated three-word windows; it is also dropped
    when its host's shrunk failure rate is above *max_failure_rate*. A null text has no
    words and fails. A document without a host is judged by its own measures alone. Null
    ids and repeated rows are kept as they are; other columns are not read.
    """
    measured = map_texts(docs, {"doc_id": id_col, "host": host_col}, text_col, _MEASURES, _start).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    measured = stored(measured, "quality-measures")
    hosts = host_verdicts(measured, max_failure_rate).select("host", "host_failure_rate", "host_kept")
    return measured.join(hosts, "host", "left").select(
        "doc_id", "host", *[c.split()[0] for c in _MEASURES.split(", ")], "base_failed", "host_failure_rate",
        (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"),
    )


def judge_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for all documents; their source is the host."""
    return judge_quality(tables.read(spark, folder, "documents"))
