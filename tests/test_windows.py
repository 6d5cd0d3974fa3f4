"""Window operators against brute-force Python on small made-up events.

The events include odd rows on purpose: ties at the same microsecond, null
values, null keys, a hot key, events exactly on tile edges and times before
1970. Tiny time blocks force the hot-key split path.
"""

import math
import random
import re
import statistics
from datetime import datetime, timedelta, timezone

import pytest

from timefeat import timeutil as tu
from timefeat.operators import asof
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg
from timefeat.plans import ads, fraud

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MIN = 60_000_000
HOUR = 60 * MIN


def _events(seed=7, n=400):
    rnd = random.Random(seed)
    base = tu.instant_micros("1969-12-31T22:00:00")
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        us = base + rnd.randrange(0, 10 * HOUR)
        if rnd.random() < 0.1:
            us = base + rnd.randrange(0, 10) * 10 * MIN
        if rnd.random() < 0.05 and rows:
            us = rows[-1][1]
        v = None if rnd.random() < 0.1 else float(rnd.choice([0, -5, 1, 2.5, 100, 7, 7, 3]))
        m = None if rnd.random() < 0.1 else rnd.choice(["x", "y", "z", "w"])
        rows.append((key, us, f"t{i:04d}", v, m))
    return rows


def _df(spark, rows):
    data = [(k, EPOCH + timedelta(microseconds=us), tid, v, m) for k, us, tid, v, m in rows]
    return spark.createDataFrame(data, "k string, ts timestamp, tid string, v double, m string")


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _brute(fn, window_rows, n=None):
    vals = [(o, v) for o, v in sorted(window_rows) if v is not None]
    xs = [v for _, v in vals]
    if fn == "count":
        return len(xs)
    if not xs:
        return [] if n else None
    if fn == "sum":
        return sum(xs)
    if fn == "mean":
        return sum(xs) / len(xs)
    if fn == "min":
        return min(xs)
    if fn == "max":
        return max(xs)
    if fn == "var_pop":
        return statistics.pvariance(xs)
    if fn == "var_samp":
        return statistics.variance(xs) if len(xs) > 1 else None
    if fn == "last":
        return xs[-1] if not n else xs[-n:]
    if fn == "first":
        return xs[:n]
    if fn == "first_distinct":
        out = []
        for x in xs:
            if x not in out:
                out.append(x)
        return out[:n]
    if fn == "last_distinct":
        out = []
        for x in reversed(xs):
            if x not in out:
                out.append(x)
        return list(reversed(out[:n]))
    raise AssertionError(fn)


AGGS = [
    Agg("v", "count", "1h"), Agg("v", "sum", "1h"), Agg("v", "mean", "30m"), Agg("v", "min", "1h"), Agg("v", "max", "20m"),
    Agg("v", "var_pop", "1h"), Agg("v", "var_samp", "1h"), Agg("v", "last", "1h"), Agg("v", "first", "1h", n=2),
    Agg("v", "last", "1h", n=2), Agg("m", "first_distinct", "1h", n=2), Agg("m", "last_distinct", "1h", n=3),
    Agg("v", "count", "20h"), Agg("v", "sum", "20h"), Agg("v", "mean", "20h"),
]


@pytest.mark.parametrize("block_tiles", [None, 121])
def test_tiled_windows_equal_brute_force(spark, block_tiles):
    rows = _events()
    out = tl.tile_features(_df(spark, rows), ["k"], "ts", "10m", AGGS, tiebreak="tid", block_tiles=block_tiles)
    got = {(r.k, tu.instant_micros(r.timestamp)): r for r in out.collect()}
    step = 10 * MIN
    ends = {(k, us - us % step + step) for k, us, *_ in rows if k is not None}
    assert set(got) == ends
    for (k, end), r in got.items():
        for a in AGGS:
            w = tu.micros(a.window)
            win = [((us, tid), (v if a.column == "v" else m)) for kk, us, tid, v, m in rows if kk == k and end - w <= us < end]
            assert _close(r[a.feature_name("10m")], _brute(a.kind.replace("last_n", "last"), win, a.n)), (k, end, a)


@pytest.mark.parametrize("block", ["1d", "7m"])
def test_asof_join_equals_brute_force(spark, block):
    rnd = random.Random(3)
    feats = _events(5, 150)
    spine = [(rnd.choice(["hot", "a", "b", "zz", None]), tu.instant_micros("1969-12-31T22:00:00") + rnd.randrange(-HOUR, 11 * HOUR)) for _ in range(120)]
    spine += [spine[0]] * 3 + [("hot", None)]
    sdf = spark.createDataFrame(
        [(k, None if us is None else EPOCH + timedelta(microseconds=us), i) for i, (k, us) in enumerate(spine)],
        "k string, timestamp timestamp, sid int",
    )
    ttl = 2 * HOUR
    out = asof.asof_join(
        sdf, _df(spark, feats), ["k"], ["v", "m"], available=tu.ts_us("ts") + 5 * MIN,
        order=[tu.ts_us("ts"), __import__("pyspark.sql.functions", fromlist=["col"]).col("tid")], ttl=ttl, prefix="f", block=block,
    )
    got = {r.sid: (r.f__v, r.f__m) for r in out.collect()}
    assert len(got) == len(spine) and out.count() == len(spine)
    for i, (k, t) in enumerate(spine):
        cands = [((us, tid), v, m, us + 5 * MIN) for kk, us, tid, v, m in feats if k is not None and kk == k and t is not None and us + 5 * MIN <= t]
        if not cands:
            assert got[i] == (None, None)
            continue
        (_, v, m, at) = max(cands)
        exp = (v, m) if t < at + ttl else (None, None)
        assert got[i] == exp, (i, k, t)


def test_lifetime_and_series_equal_brute_force(spark):
    rows = _events(13)
    series = [tl.Series("v", "sum", "40m", "10m")]
    aggs = [Agg("v", "sum", None), Agg("v", "max", None)]
    out = tl.tile_features(_df(spark, rows), ["k"], "ts", "10m", aggs, series)
    step = 10 * MIN
    for r in out.collect():
        end = tu.instant_micros(r.timestamp)
        mine = [v for kk, us, _, v, _ in rows if kk == r.k and us < end and v is not None]
        assert _close(r.v_sum_lifetime_10m, sum(mine) if mine else None)
        assert _close(r.v_max_lifetime_10m, max(mine) if mine else None)
        exp = []
        for k in range(4):
            lo = end - 4 * step + k * step
            xs = [v for kk, us, _, v, _ in rows if kk == r.k and lo <= us < lo + step and v is not None]
            exp.append(sum(xs) if xs else None)
        assert _close(r.v_sum_series_40m_10m, exp)


def test_events_find_their_windows_at_their_own_tile(spark):
    """Looking up the events themselves gives what lookup points of their own would give, null and repeated rows included."""
    hour = timedelta(hours=1)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Whole hours are tile bounds; 288 hours are a block of the three-day window.
    times = [start + n * hour for n in (0, 0, 0.5, 1, 23, 24, 24.5, 72, 73, 287, 288, 288.5, 300, 359, 360, 361)]
    rows = [(u, t, None if n % 3 == 0 else n) for u in ("a", "b", None) for n, t in enumerate(times) if u != "b" or n % 2] + [("a", None, 1), ("a", times[3], 3)]
    events = spark.createDataFrame(rows, "user_id string, timestamp timestamp, v int")
    aggs = [Agg("v", f, w) for f in ("count", "sum") for w in ("1h", "1d", "3d")] + [Agg("v", "max", None)]
    for some in (aggs[:-1], aggs):
        tiles = tl.tile_table(events, ["user_id"], "timestamp", "1h", some)
        found, expected = (
            sorted(map(str, tl.lookup(events, tiles, ["user_id"], "1h", some, "f", spine_is_events=x).collect())) for x in (True, False)
        )
        assert found == expected and len(found) == len(rows)


def test_training_set_reads_its_features_in_one_pass(spark):
    imps = spark.createDataFrame([("x", "u", 1, EPOCH, 1)], "auction_id string, user_uuid string, ad_id long, timestamp timestamp, clicked long")
    plan = ads.ad_ctr_training_set(imps)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2  # one for the features of users, one for those of users and ads


def test_category_amounts_keep_a_users_days_together(spark):
    # Days on both sides of a block's end, with two purchases each and every transaction twice.
    first = 6 * fraud.DAYS_TOGETHER - 20
    rows = [("u", f"{d}{c}", c, float(d), EPOCH + timedelta(days=first + d, hours=5)) for d in range(40) for c in ("home", "travel" if d % 2 else None)]
    txns = spark.createDataFrame(rows + rows, "user_id string, transaction_id string, category string, amt double, timestamp timestamp")
    out = fraud.user_aggregates_by_category(txns)
    found = {round((r.timestamp.astimezone(timezone.utc) - EPOCH) / timedelta(days=1)) - first - 1: r for r in out.collect()}
    assert sorted(found) == list(range(40))
    for d, r in found.items():
        days = range(max(0, d - 29), d + 1)
        assert r.home_amt_sum_30d_1d == sum(days)
        assert r.travel_amt_sum_30d_1d == (sum(x for x in days if x % 2) or None)
    blocks = re.findall(r"pmod\(_tile#\d+L, (\d+)\)", out._jdf.queryExecution().optimizedPlan().toString())
    assert blocks and all(int(b) >= 3650 for b in blocks)  # shorter blocks copy and shuffle a good part of the rows twice
