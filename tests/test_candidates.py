"""Nearest ads and related articles against brute force on small made-up rows."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

from timefeat.operators import together
from timefeat.plans import candidates

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def effective(rows, t):
    """The vector of each key that counts at *t*."""
    out = {}
    for key, ts, v in sorted((r for r in rows if r[1] <= t), key=lambda r: r[1]):
        out[key] = v if t < ts + 10 * DAY else None
    return {k: v for k, v in out.items() if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(x * x for x in b))


def expected_ads(users, ads, k):
    out = {}
    for t in (START + n * DAY for n in range(-1, 40)):
        known = effective(ads, t)
        for user, u in effective(users, t).items():
            best = sorted((-round(cosine(u, a), 9), ad) for ad, a in known.items() if len(a) == len(u))[:k]
            out |= {(user, t, rank): (ad, -s) for rank, (s, ad) in enumerate(best, 1)}
    return out


def test_top_ads_equal_brute_force(spark):
    draw = random.Random(1)
    # Few distinct values make many ties.
    vector = lambda n=3: [float(draw.randint(-1, 1)) for _ in range(n)]
    rows = lambda keys: [(k, START + timedelta(hours=draw.randint(0, 500)), vector()) for k in keys for _ in range(draw.randint(1, 3))]
    users, ads = rows([f"u{i}" for i in range(15)]), rows(range(40))
    odd = [None, [], [0.0] * 3, [None, 1.0, 1.0], [math.nan] * 3, [math.inf, 1.0, 1.0], [1.0, 1.0], [2.0] * 3, [3.0, 0.0, 0.0]]
    users += [(f"x{i}", START + i * DAY, v) for i, v in enumerate(odd)] + [("u0", START + 9 * DAY, None)] + users[:3]
    ads += [(100 + i, START + i * DAY, v) for i, v in enumerate(odd)] + [(7, START + 5 * DAY, None)] + ads[:3]
    u = spark.createDataFrame([*users, (None, START, [1.0] * 3), ("u1", None, [1.0] * 3)], "user_id string, timestamp timestamp, user_embedding array<double>")
    a = spark.createDataFrame(ads, "ad_id long, timestamp timestamp, ad_embedding array<double>")
    want = expected_ads(users, ads, 4)
    for block in (4096, 7):
        rows = candidates.user_top_ads(u, a, k=4, block=block).collect()
        found = {(r.user_id, r.timestamp.replace(tzinfo=timezone.utc) if r.timestamp.tzinfo is None else r.timestamp, r.rank): r for r in rows}
        assert len(found) == len(rows) and {k: r.ad_id for k, r in found.items()} == {k: v[0] for k, v in want.items()}
        assert all(abs(found[k].cosine_similarity - v[1]) < 1e-8 for k, v in want.items())
    assert candidates.user_top_ads(u.limit(0), a).count() == candidates.user_top_ads(u, a.limit(0)).count() == 0


def test_vectors_of_any_size_have_a_direction(spark):
    u = spark.createDataFrame([("u", START, [1e200, 1e200])], "user_id string, timestamp timestamp, user_embedding array<double>")
    a = spark.createDataFrame([(1, START, [1e-200, 0.0]), (2, START, [1e300, 1e300])], "ad_id long, timestamp timestamp, ad_embedding array<double>")
    found = [(r.ad_id, round(r.cosine_similarity, 6)) for r in candidates.user_top_ads(u, a).filter("timestamp = '2024-01-01'").orderBy("rank").collect()]
    assert found == [(2, 1.0), (1, round(math.sqrt(0.5), 6))]


def sessions(spark, rows):
    return spark.createDataFrame(rows, "session int, aid int, ts int, type string")


def test_related_articles_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(s, draw.choice([1, 1, draw.randint(2, 60), None]), s, draw.choice(["clicks", None])) for s in range(60) for _ in range(draw.randint(1, 12))]
    rows += [(1000, a, 0, "clicks") for a in range(1, 120)] + [(1001, 500, 0, "carts")] + rows[:20]
    of = {}
    for s, a, *_ in rows:
        of.setdefault(s, set()).update({a} - {None})
    shared = Counter(p for s in of.values() for a, b in combinations(sorted(s), 2) for p in ((a, b), (b, a)))
    want = {}
    for a in {x for x, _ in shared}:
        best = sorted((-n, b) for (x, b), n in shared.items() if x == a)[:5]
        want |= {(a, rank): (b, -n) for rank, (n, b) in enumerate(best, 1)}
    for chunk in (256, 7):
        found = candidates.related_articles(sessions(spark, rows), k=5, chunk=chunk).collect()
        assert {(r.aid, r.rank): (r.related_aid, r.session_count) for r in found} == want and len(found) == len(want)
    assert candidates.related_articles(sessions(spark, []), k=5).count() == 0


def test_a_long_session_is_spread(spark):
    events = sessions(spark, [(1, a, 0, "clicks") for a in range(10_000)])
    work = [len(r.left) * len(r.right) for r in together.chunk_pairs(events, "session", "aid").collect()]
    assert sum(work) >= 10_000 * 9_999 / 2 and max(work) < sum(work) / 300
    plan = candidates.related_articles(events)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan  # partitions pass on only their best partners of an article


def test_tasks_are_as_many_as_the_pairs_need(spark):
    events = sessions(spark, [(1, a, 0, "clicks") for a in range(10_000)])
    plan = together.shared_groups(events, "session", "aid", task_pairs=1_000_000)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning(51)" in plan  # 50 million pairs, from lists of a few kilobytes


def test_lists_are_shuffled_and_not_their_pairs(spark):
    events = sessions(spark, [(s, a, 0, "clicks") for s in range(20) for a in range(s, s + 30)])
    plan = candidates.related_articles(events)._jdf.queryExecution().executedPlan().toString()
    counted_and_ranked = plan[: plan.index("explode(right")]
    assert "HashAggregate" in counted_and_ranked and "Window " in counted_and_ranked and "Exchange" not in counted_and_ranked


def test_a_popular_article_has_several_tasks(spark):
    # Article 0 is in every session, beside four of its own; two sessions are longer than a chunk.
    held = [{0, *range(4 * s + 1, 4 * s + 5)} for s in range(50)] + [set(range(30)), set(range(10, 40))]
    events = sessions(spark, [(s, a, 0, "clicks") for s, items in enumerate(held) for a in items] + [(None, 0, 0, "clicks"), (3, None, 0, None), (3, 0, 9, None)])
    assert together.pair_tasks(events, "session", "aid", task_pairs=100) == (16, 9)
    shared = Counter(p for s in held for a, b in combinations(sorted(s), 2) for p in ((a, b), (b, a)))
    found = together.shared_groups(events, "session", "aid", chunk=7, task_pairs=100).collect()
    assert len(found) == len(shared) and {(r.a, r.b): r.n for r in found} == shared
    best = together.best_partners(events, "session", "aid", 5, "other", "n", chunk=7, task_pairs=100).where("aid = 0").orderBy("rank").collect()
    assert [(-r.n, r.other) for r in best] == sorted((-n, b) for (a, b), n in shared.items() if a == 0)[:5]
