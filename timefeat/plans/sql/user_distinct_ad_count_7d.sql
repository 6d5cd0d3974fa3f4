-- Exact distinct ads per ad user for each daily run of 2024-01-01 .. 2024-06-30 over 7 days.
WITH t AS (SELECT DISTINCT user_uuid AS user_id, ad_id, epoch_us("timestamp") AS us FROM ad_impressions),
runs AS (SELECT range AS r FROM range(epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') // 86400000000, epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') // 86400000000)),
u AS (SELECT DISTINCT t.user_id, runs.r FROM t JOIN runs ON t.us >= (runs.r - 6) * 86400000000 AND t.us < (runs.r + 1) * 86400000000)
SELECT u.user_id, make_timestamp((u.r + 1) * 86400000000 - 1) AS "timestamp",
  (SELECT count(DISTINCT ad_id) FROM t WHERE t.user_id = u.user_id AND t.us >= (u.r - 6) * 86400000000 AND t.us < (u.r + 1) * 86400000000) AS distinct_ad_count
FROM u
