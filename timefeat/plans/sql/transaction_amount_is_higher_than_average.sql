-- Payment requests: amount above the user's mean amount over the day before the request's 10-minute tile (0 when none).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH s AS (SELECT request_id, user_id, "timestamp", amt, (epoch_us("timestamp") // 600000000) * 600000000 AS a FROM scoring_requests WHERE kind = 'payment'),
t AS (SELECT DISTINCT user_id, transaction_id, amt, epoch_us("timestamp") AS us FROM card_transactions)
SELECT s.request_id, s.user_id, s."timestamp", s.amt,
  s.amt > coalesce((SELECT avg(amt) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 86400000000 AND t.us < s.a), 0.0)
    AS transaction_amount_is_higher_than_average__transaction_amount_is_higher_than_average
FROM s
)
