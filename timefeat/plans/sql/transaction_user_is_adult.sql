-- Adult flag of the card holder at each transaction's UTC date, one row per holder record.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp", make_timestamp(epoch_us("signup_timestamp")) AS "signup_timestamp") FROM (
WITH t AS (SELECT DISTINCT transaction_id, user_id, "timestamp" FROM card_transactions),
u AS (SELECT DISTINCT * FROM fraud_users)
SELECT t.transaction_id, t.user_id, t."timestamp", u.signup_timestamp,
  CASE WHEN regexp_full_match(u.dob, '\d{4}-\d{2}-\d{2}')
        AND date_diff('day', try_strptime(u.dob, '%Y-%m-%d')::DATE, CAST(make_timestamp(epoch_us(t."timestamp")) AS DATE)) > 6570
       THEN 1 ELSE 0 END::INTEGER AS user_is_adult
FROM t JOIN u ON t.user_id = u.user_id
)
