"""Aggregate definitions as (tile partial, frame merge, finish) expressions.

An aggregate is computed in two steps so that one pass over the events
serves every window length of a view:

* tile: a ``groupBy(keys, tile)`` partial per time bucket (map-side combinable
  where the function allows it; bounded lists otherwise),
* merge: a window-function merge of the partials over the tiles a window covers.

Nulls are skipped; an empty window gives 0 for counts, ``[]`` for lists and
null otherwise. Lists are ordered by (event time, tiebreak), oldest first.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from timefeat import timeutil as tu

SCALAR = {"count", "sum", "mean", "min", "max"}
MOMENTS = {"var_pop", "var_samp", "stddev_pop", "stddev_samp"}
LISTS = {"first", "last_n", "first_distinct", "last_distinct"}
FUNCTIONS = SCALAR | MOMENTS | LISTS | {"approx_percentile", "approx_count_distinct", "last"}


@dataclass(frozen=True)
class Agg:
    """One aggregate feature: ``function`` of ``column`` over a trailing ``window``.

    ``window`` None means lifetime (from the view's lifetime start).
    ``n`` is the list length of first/last/distinct lists; ``last`` with an
    ``n`` is the list form, without it the scalar latest value.
    """

    column: str
    function: str
    window: timedelta | str | int | None = None
    n: int | None = None
    percentile: float = 0.5
    precision: int | None = None
    name: str | None = None

    def __post_init__(self):
        fn = "last_n" if (self.function == "last" and self.n) else self.function
        if fn not in FUNCTIONS:
            raise ValueError(f"unknown aggregate {self.function!r}")
        if fn in LISTS and not self.n:
            raise ValueError(f"{self.function} needs n")

    @property
    def kind(self) -> str:
        return "last_n" if (self.function == "last" and self.n) else self.function

    def base_name(self) -> str:
        if self.kind == "approx_percentile":
            return f"{self.column}_approx_percentile_p{round(self.percentile * 100)}"
        if self.kind in LISTS:
            fn = "last" if self.kind == "last_n" else self.function
            return f"{self.column}_{fn}_{self.n}"
        return f"{self.column}_{self.function}"

    def feature_name(self, interval_label: str) -> str:
        if self.name:
            return self.name
        w = "lifetime" if self.window is None else tu.label(self.window)
        return f"{self.base_name()}_{w}_{interval_label}"


def _kll_k(a: Agg) -> int:
    return a.precision or 1000


def _hll_lgk(a: Agg) -> int:
    return a.precision or 12


def partial_names(a: Agg) -> list[str]:
    c = a.column
    k = a.kind
    if k == "count":
        return [f"_cnt__{c}"]
    if k == "sum":
        return [f"_sum__{c}", f"_cnt__{c}"]
    if k == "mean":
        return [f"_sum__{c}", f"_cnt__{c}"]
    if k in ("min", "max"):
        return [f"_{k}__{c}"]
    if k in MOMENTS:
        return [f"_mom__{c}"]
    if k == "approx_percentile":
        return [f"_kll{_kll_k(a)}__{c}"]
    if k == "approx_count_distinct":
        return [f"_hll{_hll_lgk(a)}__{c}"]
    if k == "last":
        return [f"_lastv__{c}"]
    return [f"_{k}{a.n}__{c}"]


def order_struct(time_us: Column, tiebreak: Column | None) -> Column:
    """The event order key: (time, tiebreak)."""
    tb = tiebreak if tiebreak is not None else F.lit(None).cast("string")
    return F.struct(time_us.alias("t"), tb.cast("string").alias("b"))


def rank_flags(a: Agg, keys: list[str], tile: str) -> dict[str, Column]:
    """Row flags that select at most ``n`` rows per tile for list aggregates.

    Uses running counts over one time order per tile (plus one order per
    (tile, value) for the distinct forms), never an in-memory collect of the
    whole tile, so a hot key's tile never has to fit in memory. Ties in time
    are broken by the value, as in the merged lists.
    """
    c = F.col(a.column)
    part = [F.col(k) for k in keys] + [F.col(tile)]
    name = f"_flag__{partial_names(a)[0]}"
    nn = c.isNotNull()
    by_time = Window.partitionBy(*part).orderBy(F.col("_o"), c)
    running = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part)
    if a.kind in ("first", "last_n"):
        k = F.sum(nn.cast("int")).over(running)
        if a.kind == "first":
            return {name: nn & (k <= a.n)}
        return {name: nn & (k > F.count(c).over(whole) - a.n)}
    per_value = Window.partitionBy(*part, c)
    occ = F.row_number().over(per_value.orderBy(F.col("_o")))
    if a.kind == "first_distinct":
        is_occ = nn & (occ == 1)
        k = F.sum(is_occ.cast("int")).over(running)
        return {name: is_occ & (k <= a.n)}
    is_occ = nn & (occ == F.count(F.lit(1)).over(per_value))
    later = F.sum(is_occ.cast("int")).over(whole) - F.sum(is_occ.cast("int")).over(running)
    return {name: is_occ & (later < a.n)}


def tile_partials(a: Agg) -> dict[str, Column]:
    """Aggregate expressions of the tile ``groupBy`` for one feature."""
    c = F.col(a.column)
    names = partial_names(a)
    k = a.kind
    if k == "count":
        return {names[0]: F.count(c)}
    if k in ("sum", "mean"):
        return {names[0]: F.sum(c), names[1]: F.count(c)}
    if k == "min":
        return {names[0]: F.min(c)}
    if k == "max":
        return {names[0]: F.max(c)}
    if k in MOMENTS:
        d = c.cast("double")
        n = F.count(d)
        return {
            names[0]: F.struct(
                n.alias("n"),
                F.coalesce(F.avg(d), F.lit(0.0)).alias("mean"),
                F.coalesce(F.var_pop(d) * n, F.lit(0.0)).alias("m2"),
            )
        }
    if k == "approx_percentile":
        return {names[0]: F.expr(f"kll_sketch_agg_double(cast(`{a.column}` as double), {_kll_k(a)})")}
    if k == "approx_count_distinct":
        return {names[0]: F.expr(f"hll_sketch_agg(`{a.column}`, {_hll_lgk(a)})")}
    if k == "last":
        return {names[0]: F.max(F.when(c.isNotNull(), F.struct(F.col("_o").alias("o"), c.alias("v"))))}
    flag = F.col(f"_flag__{names[0]}")
    return {names[0]: F.collect_list(F.when(flag, F.struct(F.col("_o").alias("o"), c.alias("v"))))}


def _chan_merge(lst: Column) -> Column:
    """Merge (n, mean, M2) partials pairwise (Chan, Golub and LeVeque)."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def step(acc, x):
        n = acc["n"] + x["n"]
        d = x["mean"] - acc["mean"]
        return F.when(x["n"] == 0, acc).otherwise(
            F.struct(
                n.alias("n"),
                (acc["mean"] + d * x["n"] / n).alias("mean"),
                (acc["m2"] + x["m2"] + d * d * acc["n"] * x["n"] / n).alias("m2"),
            )
        )

    return F.aggregate(lst, zero, step)


def merged_feature(a: Agg, frame) -> Column:
    """The finished feature value of ``a`` over a window ``frame`` of tiles."""
    names = partial_names(a)
    k = a.kind
    p = [F.col(n) for n in names]
    if k == "count":
        return F.coalesce(F.sum(p[0]).over(frame), F.lit(0)).cast("long")
    if k == "sum":
        return F.sum(p[0]).over(frame)
    if k == "mean":
        return F.try_divide(F.sum(p[0]).over(frame).cast("double"), F.sum(p[1]).over(frame))
    if k == "min":
        return F.min(p[0]).over(frame)
    if k == "max":
        return F.max(p[0]).over(frame)
    if k in MOMENTS:
        m = _chan_merge(F.collect_list(p[0]).over(frame))
        n, m2 = m["n"], m["m2"]
        if k in ("var_pop", "stddev_pop"):
            v = F.when(n > 0, m2 / n)
        else:
            v = F.when(n > 1, m2 / (n - 1))
        return F.sqrt(v) if k.startswith("stddev") else v
    if k == "approx_percentile":
        sk = F.expr(f"kll_merge_agg_double(`{names[0]}`)").over(frame)
        return F.when(
            F.coalesce(F.call_function("kll_sketch_get_n_double", sk), F.lit(0)) > 0,
            F.call_function("kll_sketch_get_quantile_double", sk, F.lit(float(a.percentile))),
        )
    if k == "approx_count_distinct":
        sk = F.expr(f"hll_union_agg(`{names[0]}`, true)").over(frame)
        return F.coalesce(F.call_function("hll_sketch_estimate", sk), F.lit(0)).cast("long")
    if k == "last":
        return F.max(p[0]).over(frame).getField("v")
    flat = F.array_sort(F.flatten(F.collect_list(p[0]).over(frame)))
    return finish_list(a, flat)


def finish_list(a: Agg, sorted_entries: Column) -> Column:
    """Values of a list aggregate from (order, value) entries sorted oldest first."""
    n = a.n
    vals = F.transform(sorted_entries, lambda x: x["v"])
    if a.kind == "first":
        return F.slice(vals, 1, n)
    if a.kind == "last_n":
        return F.slice(vals, F.greatest(F.size(vals) - n + 1, F.lit(1)), n)
    if a.kind == "first_distinct":
        return F.slice(F.array_distinct(vals), 1, n)
    return F.reverse(F.slice(F.array_distinct(F.reverse(vals)), 1, n))
