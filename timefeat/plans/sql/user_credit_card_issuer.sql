-- Issuer of the latest holder record a daily batch had published by each payment request; 3650-day expiry.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH s AS (SELECT row_number() OVER () AS rid, request_id, user_id, "timestamp" FROM scoring_requests WHERE kind = 'payment'),
u AS (SELECT DISTINCT user_id, epoch_us(signup_timestamp) AS us, (epoch_us(signup_timestamp) // 86400000000 + 1) * 86400000000 AS vis,
        CASE left(CAST(cc_num AS VARCHAR), 1) WHEN '4' THEN 'Visa' WHEN '5' THEN 'MasterCard' WHEN '6' THEN 'Discover' ELSE 'other' END AS issuer
      FROM fraud_users),
best AS (
  SELECT s.rid AS rid, arg_max_null(u.issuer, u.us) AS issuer, arg_max_null(u.vis, u.us) AS vis
  FROM s JOIN u ON u.user_id = s.user_id AND u.vis <= epoch_us(s."timestamp")
  GROUP BY s.rid)
SELECT s.request_id, s.user_id, s."timestamp",
  CASE WHEN epoch_us(s."timestamp") < best.vis + 3650 * 86400000000 THEN best.issuer END AS user_credit_card_issuer__credit_card_issuer
FROM s LEFT JOIN best ON best.rid = s.rid
)
