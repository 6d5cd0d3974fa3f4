-- Transactions per (user, merchant) over trailing 1, 30 and 90 days at each daily tile end.
WITH t AS (SELECT DISTINCT * FROM card_transactions WHERE merchant IS NOT NULL),
d AS (SELECT DISTINCT user_id, merchant, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS e FROM t)
SELECT d.user_id, d.merchant, make_timestamp(d.e) AS "timestamp",
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND t.merchant = d.merchant AND epoch_us(t."timestamp") >= d.e - 86400000000 AND epoch_us(t."timestamp") < d.e) AS transaction_count_1d_1d,
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND t.merchant = d.merchant AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS transaction_count_30d_1d,
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND t.merchant = d.merchant AND epoch_us(t."timestamp") >= d.e - 90 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS transaction_count_90d_1d
FROM d
