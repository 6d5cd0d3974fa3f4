-- Home position of every distinct card holder record.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("signup_timestamp")) AS "signup_timestamp") FROM (
SELECT DISTINCT user_id, signup_timestamp, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long FROM fraud_users
)
