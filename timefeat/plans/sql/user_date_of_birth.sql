-- Birth date of every distinct card holder record as an ISO string.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("signup_timestamp")) AS "signup_timestamp") FROM (
SELECT DISTINCT user_id, signup_timestamp,
  CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN strftime(try_strptime(dob, '%Y-%m-%d'), '%Y-%m-%d') END AS user_date_of_birth
FROM fraud_users
)
