-- Transaction counts over the 1, 30 and 90 whole days before each payment request's UTC day;
-- null where daily history from 2022-05-01 to 2024-07-03 does not cover the window.
-- Timestamps are returned as UTC date-times without a zone.
WITH s AS (SELECT request_id, user_id, epoch_us("timestamp") AS us, (epoch_us("timestamp") // 86400000000) * 86400000000 AS a FROM scoring_requests WHERE kind = 'payment'),
t AS (SELECT DISTINCT user_id, transaction_id, epoch_us("timestamp") AS us FROM card_transactions),
h AS (SELECT epoch_us(TIMESTAMP '2022-05-01') AS first_end, epoch_us(TIMESTAMP '2024-07-03') AS past_end)
SELECT s.request_id, s.user_id, make_timestamp(s.us) AS "timestamp",
  CASE WHEN s.a < first_end OR s.a >= past_end THEN NULL ELSE
    (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 86400000000 AND t.us < s.a) END AS user_transaction_counts__transaction_count_1d_1d,
  CASE WHEN s.a - 29 * 86400000000 < first_end OR s.a >= past_end THEN NULL ELSE
    (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 30 * 86400000000 AND t.us < s.a) END AS user_transaction_counts__transaction_count_30d_1d,
  CASE WHEN s.a - 89 * 86400000000 < first_end OR s.a >= past_end THEN NULL ELSE
    (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 90 * 86400000000 AND t.us < s.a) END AS user_transaction_counts__transaction_count_90d_1d
FROM s, h
