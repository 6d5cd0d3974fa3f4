-- Whole days from the user's birth date to each request's local clock time (offset discarded).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH u AS (SELECT DISTINCT user_id, epoch_us(signup_timestamp) AS us, (epoch_us(signup_timestamp) // 86400000000 + 1) * 86400000000 AS vis,
             CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dob, '%Y-%m-%d')::DATE END AS dob FROM fraud_users),
s AS (SELECT request_id, user_id, "timestamp", request_time FROM scoring_requests WHERE kind IN ('payment', 'transfer')),
h AS (SELECT s.*, (SELECT {'dob': arg_max_null(u.dob, u.us), 'vis': arg_max_null(u.vis, u.us)} FROM u WHERE u.user_id = s.user_id AND u.vis <= epoch_us(s."timestamp")) AS hh FROM s)
SELECT request_id, user_id, "timestamp", request_time,
  CASE WHEN epoch_us("timestamp") < hh.vis + 3650 * 86400000000
       THEN date_diff('day', hh.dob, CAST(TRY_CAST(replace(regexp_replace(request_time, '(Z|[+-]\d{2}:?\d{2})$', ''), 'T', ' ') AS TIMESTAMP) AS DATE)) END AS user_age__user_age
FROM h
)
