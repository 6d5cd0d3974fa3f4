"""Customers defrauded elsewhere, against brute force on small made-up transactions with ties, nulls and repeated rows."""

import random
from datetime import datetime, timedelta, timezone

from timefeat.plans.compromise import compromised_merchants

SCHEMA = "transaction_id string, user_id string, merchant string, timestamp timestamp, is_fraud bigint, day string"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def expected(rows, days):
    out = {}
    for _, user, merchant, t, _, _ in {r for r in rows if r[2] and r[3]}:
        customers, defrauded = out.setdefault((merchant, t.date()), (set(), set()))
        if user:
            customers.add(user)
            if any(u == user and m and m != merchant and f == 1 and s and t < s <= t + timedelta(days=days) for _, u, m, s, f, _ in rows):
                defrauded.add(user)
    return sorted((*k, len(a), len(b)) for k, (a, b) in out.items())


def test_equals_brute_force(spark):
    draw = random.Random(4)
    for days, hours in [(3, 6), (3, 24), (1, 1)]:
        rows = [
            (str(i), draw.choice(["u", "u", "v", "w", None]), draw.choice(["a", "b", "c", None]),
             draw.choice([None] + 20 * [START + timedelta(hours=hours * draw.randint(0, 60))]), draw.choice([0, 0, 0, 0, 1, None]), "clashing name")
            for i in range(250)
        ]
        found = compromised_merchants(spark.createDataFrame(rows + rows[:40], SCHEMA), days).collect()
        assert sorted(map(tuple, found)) == expected(rows, days)
    assert compromised_merchants(spark.createDataFrame([], SCHEMA)).count() == 0
