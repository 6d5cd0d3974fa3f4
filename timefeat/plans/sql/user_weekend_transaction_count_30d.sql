-- Count of the weekend flag (all transactions) per user over 30 days at each daily tile end.
WITH t AS (SELECT DISTINCT * FROM card_transactions),
d AS (SELECT DISTINCT user_id, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS e FROM t)
SELECT d.user_id, make_timestamp(d.e) AS "timestamp",
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS is_weekend_count_30d_1d
FROM d
