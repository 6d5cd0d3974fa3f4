-- Payment requests with the user's transactions in (t - W, t] for W = 1 minute, 30 minutes, 1 hour.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH s AS (SELECT request_id, user_id, "timestamp", epoch_us("timestamp") AS us FROM scoring_requests WHERE kind = 'payment'),
t AS (SELECT DISTINCT user_id, transaction_id, epoch_us("timestamp") AS us FROM card_transactions)
SELECT s.request_id, s.user_id, s."timestamp",
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us > s.us - 60000000 AND t.us <= s.us) AS user_continuous_transaction_count__transaction_count_1m_continuous,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us > s.us - 1800000000 AND t.us <= s.us) AS user_continuous_transaction_count__transaction_count_30m_continuous,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us > s.us - 3600000000 AND t.us <= s.us) AS user_continuous_transaction_count__transaction_count_1h_continuous
FROM s
)
