-- Seven daily amount sums per user, oldest first, ending with the current day.
WITH t AS (SELECT DISTINCT * FROM card_transactions),
d AS (SELECT DISTINCT user_id, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS e FROM t)
SELECT d.user_id, make_timestamp(d.e) AS "timestamp", list_value(
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 7 * 86400000000 AND epoch_us(t."timestamp") < d.e - 6 * 86400000000),
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 6 * 86400000000 AND epoch_us(t."timestamp") < d.e - 5 * 86400000000),
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 5 * 86400000000 AND epoch_us(t."timestamp") < d.e - 4 * 86400000000),
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 4 * 86400000000 AND epoch_us(t."timestamp") < d.e - 3 * 86400000000),
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 3 * 86400000000 AND epoch_us(t."timestamp") < d.e - 2 * 86400000000),
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 2 * 86400000000 AND epoch_us(t."timestamp") < d.e - 1 * 86400000000),
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND epoch_us(t."timestamp") >= d.e - 1 * 86400000000 AND epoch_us(t."timestamp") < d.e - 0 * 86400000000)) AS amt_sum_series_7d_1d
FROM d
