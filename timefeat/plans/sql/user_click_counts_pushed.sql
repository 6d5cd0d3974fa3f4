-- Per pushed click event, the user's non-null click values in (t - W, t] for W = 1 hour, 1 day, 3 days.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH t AS (SELECT user_id, "timestamp", clicked, epoch_us("timestamp") AS us FROM user_click_pushes WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT s.user_id, s."timestamp", s.clicked,
  (SELECT count(clicked) FROM t WHERE t.user_id = s.user_id AND t.us > s.us - 3600000000 AND t.us <= s.us) AS clicked_count_1h_continuous,
  (SELECT count(clicked) FROM t WHERE t.user_id = s.user_id AND t.us > s.us - 86400000000 AND t.us <= s.us) AS clicked_count_1d_continuous,
  (SELECT count(clicked) FROM t WHERE t.user_id = s.user_id AND t.us > s.us - 3 * 86400000000 AND t.us <= s.us) AS clicked_count_3d_continuous
FROM t s
)
