-- Card issuer of every distinct card holder record signed up in [2017-01-01, 2024-07-01).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("signup_timestamp")) AS "signup_timestamp") FROM (
SELECT DISTINCT user_id, signup_timestamp,
  CASE left(CAST(cc_num AS VARCHAR), 1) WHEN '4' THEN 'Visa' WHEN '5' THEN 'MasterCard' WHEN '6' THEN 'Discover' ELSE 'other' END AS credit_card_issuer
FROM fraud_users
WHERE signup_timestamp >= TIMESTAMPTZ '2017-01-01 00:00:00+00' AND signup_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
