-- Latest amount a daily batch had published by each payment request's time; 30-day expiry.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH s AS (SELECT row_number() OVER () AS rid, request_id, user_id, "timestamp" FROM scoring_requests WHERE kind = 'payment'),
t AS (SELECT DISTINCT user_id, transaction_id, amt, epoch_us("timestamp") AS us, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS vis FROM card_transactions),
best AS (
  SELECT s.rid AS rid, arg_max_null(t.amt, (t.us, t.transaction_id)) AS amt,
         arg_max_null(t.vis, (t.us, t.transaction_id)) AS vis
  FROM s JOIN t ON t.user_id = s.user_id AND t.vis <= epoch_us(s."timestamp")
  GROUP BY s.rid)
SELECT s.request_id, s.user_id, s."timestamp",
  CASE WHEN epoch_us(s."timestamp") < best.vis + 30 * 86400000000 THEN best.amt END AS last_transaction_amount__amt
FROM s LEFT JOIN best ON best.rid = s.rid
)
