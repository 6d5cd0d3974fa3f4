"""Ways to write a view's transformation, all producing one lazy DataFrame.

* ``sql_transform``: Spark SQL over named input DataFrames (``{name}`` placeholders).
* ``pipeline``: reusable DataFrame steps chained with constant arguments.
* ``pandas_transform``: a pandas function, run per partition (row-local) or per
  key group; the caller states which, since a per-partition function must not
  group or join across rows.
* ``per_period``: run a transform that needs its period's end time once per
  period of a range and union the results; prefer a single windowed job where
  one exists (see ``operators.periodic``).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from timefeat import timeutil as tu


def sql_transform(spark: SparkSession, query: str, **inputs: DataFrame) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(query, **inputs)


def pipeline(df: DataFrame, *steps) -> DataFrame:
    """Apply ``(function, *constant_args)`` steps in order: ``df.transform(f, *args)``."""
    for step in steps:
        fn, args = (step[0], step[1:]) if isinstance(step, tuple) else (step, ())
        df = df.transform(fn, *args)
    return df


def pandas_transform(df: DataFrame, fn: Callable, schema, by: list[str] | None = None) -> DataFrame:
    """A pandas function from one frame to one frame.

    With ``by`` the function sees all rows of one key group (``applyInPandas``,
    a shuffle by the keys); without it, one Arrow batch of a partition at a
    time (``mapInPandas``, no shuffle), so it must be row-local.
    """
    if by:
        return df.groupBy(*by).applyInPandas(fn, schema)

    def batches(it):
        for pdf in it:
            yield fn(pdf)

    return df.mapInPandas(batches, schema)


def per_period(transform: Callable, start, end, period="1d", lookback=None) -> DataFrame:
    """Union of ``transform(period_start, period_end)`` for every period of ``[start, end)``.

    The number of periods is bounded by the range; each call is a lazy plan.
    """
    step = tu.micros(period)
    a, b = tu.instant_micros(start), tu.instant_micros(end)
    out = None
    t = a - a % step
    while t < b:
        part = transform(tu.instant(t), tu.instant(t + step))
        out = part if out is None else out.unionByName(part)
        t += step
    if out is None:
        raise ValueError("empty range")
    return out
