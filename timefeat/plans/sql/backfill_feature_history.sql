-- Daily transaction counts per user stamped in [2024-02-01, 2024-06-01), windows reading earlier events.
WITH t AS (SELECT DISTINCT * FROM card_transactions),
d AS (SELECT DISTINCT user_id, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS e FROM t)
SELECT d.user_id, make_timestamp(d.e) AS "timestamp",
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 86400000000 AND epoch_us(t."timestamp") < d.e) AS transaction_count_1d_1d,
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS transaction_count_30d_1d,
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 90 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS transaction_count_90d_1d
FROM d
WHERE d.e >= epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') AND d.e < epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00')
