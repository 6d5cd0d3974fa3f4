-- Lifetime max and sum of amounts per user since 2000-01-01 at each daily tile end.
WITH t AS (SELECT DISTINCT * FROM card_transactions WHERE epoch_us("timestamp") >= 946684800000000),
d AS (SELECT DISTINCT user_id, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS e FROM t)
SELECT d.user_id, make_timestamp(d.e) AS "timestamp",
  (SELECT max(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") < d.e) AS amt_max_lifetime_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") < d.e) AS amt_sum_lifetime_1d
FROM d
