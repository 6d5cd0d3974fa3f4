-- Transaction counts over the 1, 30 and 90 whole days before each payment request's UTC day.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH s AS (SELECT request_id, user_id, "timestamp", (epoch_us("timestamp") // 86400000000) * 86400000000 AS a FROM scoring_requests WHERE kind = 'payment'),
t AS (SELECT DISTINCT user_id, transaction_id, epoch_us("timestamp") AS us FROM card_transactions)
SELECT s.request_id, s.user_id, s."timestamp",
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 86400000000 AND t.us < s.a) AS user_transaction_counts__transaction_count_1d_1d,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 30 * 86400000000 AND t.us < s.a) AS user_transaction_counts__transaction_count_30d_1d,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 90 * 86400000000 AND t.us < s.a) AS user_transaction_counts__transaction_count_90d_1d
FROM s
)
