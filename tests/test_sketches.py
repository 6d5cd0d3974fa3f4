"""Sketch-based features against exact answers, within the stated error bounds.

Distinct counts: |estimate - exact| <= max(1, 10% of exact) for at least 99%
of values and <= 1 + 25% of exact for all. Medians: an observed value whose
rank is within 1% of n plus one of ceil(n / 2).
"""

import bisect
import math
from collections import defaultdict

import pytest

from tests.conftest import tables
from tests.oracle import duck
from timefeat import timeutil as tu
from timefeat.plans import ads, fraud, recsys, streams

D = 86_400_000_000


def _check_distinct(pairs):
    assert pairs
    bad = [(e, x) for e, x in pairs if abs(e - x) > max(1, 0.10 * x)]
    assert len(bad) <= 0.01 * len(pairs), bad[:5]
    assert all(abs(e - x) <= 1 + 0.25 * x for e, x in pairs)


@pytest.fixture(scope="module")
def con():
    return duck(tables("sf0.1"))


def test_approx_distinct_merchants(spark, con):
    est = {(r.user_id, tu.instant_micros(r.timestamp)): r.merchant_approx_count_distinct_30d_1d
           for r in fraud.user_approx_distinct_merchant_count_30d_job(spark, tables("sf0.1")).collect()}
    exact = dict(((u, e), n) for u, e, n in con.execute(f"""
        WITH t AS (SELECT user_id, merchant, epoch_us("timestamp") AS us FROM card_transactions),
        d AS (SELECT DISTINCT user_id, (us // {D} + 1) * {D} AS e FROM t)
        SELECT d.user_id, d.e, (SELECT count(DISTINCT merchant) FROM t WHERE t.user_id = d.user_id AND t.us >= d.e - 30 * {D} AND t.us < d.e) FROM d
    """).fetchall())
    assert set(est) == set(exact)
    _check_distinct([(est[k], exact[k]) for k in exact])


def test_article_sessions_and_session_articles(spark, con):
    est = {(r.aid, tu.instant_micros(r.timestamp)): r.session_approx_count_distinct_30d_1d
           for r in recsys.article_sessions_job(spark, tables("sf0.1")).collect()}
    exact = dict(((a, e), n) for a, e, n in con.execute(f"""
        WITH t AS (SELECT aid, session, CAST(ts AS BIGINT) * 1000000 AS us FROM session_events WHERE aid IS NOT NULL),
        d AS (SELECT DISTINCT aid, (us // {D} + 1) * {D} AS e FROM t)
        SELECT d.aid, d.e, (SELECT count(DISTINCT session) FROM t WHERE t.aid = d.aid AND t.us >= d.e - 30 * {D} AND t.us < d.e) FROM d
    """).fetchall())
    assert set(est) == set(exact)
    _check_distinct([(est[k], exact[k]) for k in exact])
    rows = recsys.session_approx_count_articles_job(spark, tables("sf0.1")).collect()
    exact = {(s, e): (a, b, c) for s, e, a, b, c in con.execute(f"""
        WITH t AS (SELECT session, aid, CAST(ts AS BIGINT) * 1000000 AS us FROM session_events),
        d AS (SELECT DISTINCT session, (us // {D} + 1) * {D} AS e FROM t)
        SELECT d.session, d.e,
          (SELECT count(DISTINCT aid) FROM t WHERE t.session = d.session AND t.us >= d.e - {D} AND t.us < d.e),
          (SELECT count(DISTINCT aid) FROM t WHERE t.session = d.session AND t.us >= d.e - 3 * {D} AND t.us < d.e),
          (SELECT count(DISTINCT aid) FROM t WHERE t.session = d.session AND t.us >= d.e - 7 * {D} AND t.us < d.e) FROM d
    """).fetchall()}
    pairs = []
    for r in rows:
        x = exact[(r.session, tu.instant_micros(r.timestamp))]
        pairs += list(zip((r.aid_approx_count_distinct_1d_1d, r.aid_approx_count_distinct_3d_1d, r.aid_approx_count_distinct_7d_1d), x))
    assert len(rows) == len(exact)
    _check_distinct(pairs)


def test_approx_distinct_ads_match_exact_rows(spark):
    folder = tables("sf0.1")
    approx = {(r.user_id, r.timestamp): r.distinct_ad_count for r in ads.user_distinct_ad_count_7d_approx_job(spark, folder).collect()}
    exact = {(r.user_id, r.timestamp): r.distinct_ad_count for r in ads.user_distinct_ad_count_7d_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    _check_distinct([(approx[k], exact[k]) for k in exact])


def _rank_ok(value, values):
    s = sorted(values)
    n = len(s)
    lo, hi = bisect.bisect_left(s, value) + 1, bisect.bisect_right(s, value)
    target = math.ceil(n / 2)
    return lo <= hi and (lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1))


def test_median_is_an_observed_value_near_the_middle_rank(spark, con):
    rows = fraud.user_median_amount_30d_job(spark, tables("sf0.1")).collect()
    ev = defaultdict(list)
    for u, us, a in con.execute('SELECT DISTINCT ON (transaction_id) user_id, epoch_us("timestamp"), amt FROM card_transactions').fetchall():
        ev[u].append((us, a))
    for r in rows:
        end = tu.instant_micros(r.timestamp)
        vals = [a for us, a in ev[r.user_id] if end - 30 * D <= us < end and a is not None]
        m = r.amt_approx_percentile_p50_30d_1d
        if not vals:
            assert m is None
        else:
            assert _rank_ok(m, vals), (r, len(vals))


def test_stream_aggregation_features(spark, con):
    from tests.oracle import compare_rows

    out = streams.user_transaction_aggregation_features_job(spark, tables("sf0.01"))
    c = duck(tables("sf0.01"))
    decoded = c.execute(__import__("timefeat.plans.sql", fromlist=["load"]).load("decode_transaction_stream")).fetchall()
    seen, ev = set(), defaultdict(list)
    for seq, arr, user, tid, cat, amt, fr, merch, lat, lon, ts in sorted(decoded):
        if tid in seen:
            continue
        seen.add(tid)
        if user is not None:
            ev[user].append((tu.instant_micros(ts), tid, amt, merch))
    step, hour = 300_000_000, 3_600_000_000
    expected = []
    ends = {(u, us - us % step + step) for u, rows in ev.items() for us, *_ in rows}
    for u, end in ends:
        w = sorted(r for r in ev[u] if end - hour <= r[0] < end)
        xs = [a for _, _, a, _ in w if a is not None]
        ms = [m for _, _, _, m in w if m is not None]
        fd, ld = [], []
        for m in ms:
            if m not in fd:
                fd.append(m)
        for m in reversed(ms):
            if m not in ld:
                ld.append(m)
        n = len(xs)
        mean = sum(xs) / n if n else None
        vp = sum((x - mean) ** 2 for x in xs) / n if n else None
        vs = sum((x - mean) ** 2 for x in xs) / (n - 1) if n > 1 else None
        expected.append((u, end, sum(xs) if n else None, mean, n, min(xs) if n else None, max(xs) if n else None,
                         math.sqrt(vp) if n else None, math.sqrt(vs) if vs is not None else None, vp, vs,
                         xs[-1] if n else None, tuple(xs[:2]), tuple(xs[-2:]), tuple(fd[:2]), tuple(reversed(ld[:2]))))
    got = []
    for r in out.collect():
        end = tu.instant_micros(r.timestamp)
        vals = [a for us, _, a, _ in ev[r.user_id] if end - hour <= us < end and a is not None]
        p = r.amt_approx_percentile_p50_1h_5m
        assert (p is None and not vals) or _rank_ok(p, vals)
        got.append((r.user_id, end, r.amt_sum_1h_5m, r.amt_mean_1h_5m, r.amt_count_1h_5m, r.amt_min_1h_5m, r.amt_max_1h_5m,
                    r.amt_stddev_pop_1h_5m, r.amt_stddev_samp_1h_5m, r.amt_var_pop_1h_5m, r.amt_var_samp_1h_5m, r.amt_last_1h_5m,
                    tuple(r.amt_first_2_1h_5m), tuple(r.amt_last_2_1h_5m), tuple(r.merchant_first_distinct_2_1h_5m),
                    tuple(r.merchant_last_distinct_2_1h_5m)))
    assert compare_rows(got, expected) is None


def test_stream_aggregation_features_continuous(spark):
    from tests.oracle import compare_rows

    out = streams.user_transaction_aggregation_features_continuous_job(spark, tables("sf0.01"))
    c = duck(tables("sf0.01"))
    decoded = c.execute(__import__("timefeat.plans.sql", fromlist=["load"]).load("decode_transaction_stream")).fetchall()
    seen, ev = set(), defaultdict(list)
    for seq, arr, user, tid, cat, amt, fr, merch, lat, lon, ts in sorted(decoded):
        if tid in seen:
            continue
        seen.add(tid)
        if user is not None:
            ev[user].append((tu.instant_micros(ts), tid, amt, merch))
    hour = 3_600_000_000
    expected, got = [], []
    for r in out.collect():
        t = tu.instant_micros(r.timestamp)
        w = sorted(x for x in ev[r.user_id] if t - hour < x[0] <= t)
        xs = [a for _, _, a, _ in w if a is not None]
        ms = [m for _, _, _, m in w if m is not None]
        fd, ld = [], []
        for m in ms:
            if m not in fd:
                fd.append(m)
        for m in reversed(ms):
            if m not in ld:
                ld.append(m)
        n = len(xs)
        mean = sum(xs) / n if n else None
        vp = sum((x - mean) ** 2 for x in xs) / n if n else None
        vs = sum((x - mean) ** 2 for x in xs) / (n - 1) if n > 1 else None
        p = r.amt_approx_percentile_p50_1h_continuous
        assert (p is None and not xs) or _rank_ok(p, xs)
        expected.append((r.transaction_id, sum(xs) if n else None, mean, n, min(xs) if n else None, max(xs) if n else None,
                         math.sqrt(vp) if n else None, math.sqrt(vs) if vs is not None else None, vp, vs,
                         xs[-1] if n else None, tuple(xs[:2]), tuple(xs[-2:]), tuple(fd[:2]), tuple(reversed(ld[:2]))))
        got.append((r.transaction_id, r.amt_sum_1h_continuous, r.amt_mean_1h_continuous, r.amt_count_1h_continuous,
                    r.amt_min_1h_continuous, r.amt_max_1h_continuous, r.amt_stddev_pop_1h_continuous, r.amt_stddev_samp_1h_continuous,
                    r.amt_var_pop_1h_continuous, r.amt_var_samp_1h_continuous, r.amt_last_1h_continuous, tuple(r.amt_first_2_1h_continuous),
                    tuple(r.amt_last_2_1h_continuous), tuple(r.merchant_first_distinct_2_1h_continuous),
                    tuple(r.merchant_last_distinct_2_1h_continuous)))
    assert compare_rows(got, expected) is None


def test_recommender_service_against_exact_counts(spark, con):
    rows = recsys.recommender_feature_service_job(spark, tables("sf0.1")).collect()
    exact = {r[0]: r[1:] for r in con.execute(f"""
        WITH s AS (SELECT request_id, session, aid, (epoch_us("timestamp") // {D}) * {D} AS a FROM scoring_requests WHERE kind = 'feed'),
        t AS (SELECT session, aid, CAST(ts AS BIGINT) * 1000000 AS us FROM session_events)
        SELECT s.request_id,
          (SELECT count(DISTINCT t.session) FROM t WHERE t.aid = s.aid AND t.us >= s.a - 30 * {D} AND t.us < s.a),
          (SELECT count(DISTINCT t.aid) FROM t WHERE t.session = s.session AND t.us >= s.a - {D} AND t.us < s.a),
          (SELECT count(DISTINCT t.aid) FROM t WHERE t.session = s.session AND t.us >= s.a - 3 * {D} AND t.us < s.a),
          (SELECT count(DISTINCT t.aid) FROM t WHERE t.session = s.session AND t.us >= s.a - 7 * {D} AND t.us < s.a)
        FROM s
    """).fetchall()}
    assert len(rows) == con.execute("SELECT count(*) FROM scoring_requests WHERE kind = 'feed'").fetchall()[0][0]
    pairs = []
    for r in rows:
        got = (r.article_sessions__session_approx_count_distinct_30d_1d, r.session_approx_count_articles__aid_approx_count_distinct_1d_1d,
               r.session_approx_count_articles__aid_approx_count_distinct_3d_1d, r.session_approx_count_articles__aid_approx_count_distinct_7d_1d)
        pairs += [(g, x or 0) for g, x in zip(got, exact[r.request_id])]
    _check_distinct(pairs)
