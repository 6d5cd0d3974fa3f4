-- Latest pushed login counts at each payment request's time; rows expire after 7 days.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH s AS (SELECT row_number() OVER () AS rid, request_id, user_id, "timestamp" FROM scoring_requests WHERE kind = 'payment'),
l AS (SELECT DISTINCT user_id, epoch_us("timestamp") AS us, user_login_count_7d, user_login_count_30d FROM user_login_counts),
best AS (
  SELECT s.rid AS rid, arg_max_null(l.us, l.us) AS us, arg_max_null(l.user_login_count_7d, l.us) AS c7, arg_max_null(l.user_login_count_30d, l.us) AS c30
  FROM s JOIN l ON l.user_id = s.user_id AND l.us <= epoch_us(s."timestamp")
  GROUP BY s.rid)
SELECT s.request_id, s.user_id, s."timestamp",
  CASE WHEN epoch_us(s."timestamp") < best.us + 7 * 86400000000 THEN best.c7 END AS user_login_counts__user_login_count_7d,
  CASE WHEN epoch_us(s."timestamp") < best.us + 7 * 86400000000 THEN best.c30 END AS user_login_counts__user_login_count_30d
FROM s LEFT JOIN best ON best.rid = s.rid
)
