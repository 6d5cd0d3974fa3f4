-- Every impression with its label and point-in-time hourly user, user-ad and daily distinct-ad features.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH t AS (SELECT user_uuid AS user_id, ad_id, clicked, epoch_us("timestamp") AS us FROM ad_impressions),
s AS (SELECT auction_id, user_uuid AS user_id, ad_id, "timestamp", clicked, (epoch_us("timestamp") // 3600000000) * 3600000000 AS a,
             epoch_us("timestamp") // 86400000000 - 1 AS r FROM ad_impressions)
SELECT s.auction_id, s.user_id, s.ad_id, s."timestamp", s.clicked,
  (SELECT count(clicked) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 3600000000 AND t.us < s.a) AS user_click_counts__clicked_count_1h_1h,
  (SELECT count(clicked) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 86400000000 AND t.us < s.a) AS user_click_counts__clicked_count_1d_1h,
  (SELECT count(clicked) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 259200000000 AND t.us < s.a) AS user_click_counts__clicked_count_3d_1h,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 3600000000 AND t.us < s.a) AS user_impression_counts__impression_count_1h_1h,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 86400000000 AND t.us < s.a) AS user_impression_counts__impression_count_1d_1h,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.us >= s.a - 259200000000 AND t.us < s.a) AS user_impression_counts__impression_count_3d_1h,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.ad_id = s.ad_id AND t.us >= s.a - 3600000000 AND t.us < s.a) AS user_ad_impression_counts__impression_count_1h_1h,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.ad_id = s.ad_id AND t.us >= s.a - 86400000000 AND t.us < s.a) AS user_ad_impression_counts__impression_count_1d_1h,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.ad_id = s.ad_id AND t.us >= s.a - 259200000000 AND t.us < s.a) AS user_ad_impression_counts__impression_count_3d_1h,
  (SELECT CASE WHEN count(*) > 0 THEN count(DISTINCT ad_id) END FROM t WHERE t.user_id = s.user_id AND t.us >= (s.r - 6) * 86400000000 AND t.us < (s.r + 1) * 86400000000) AS user_distinct_ad_count_7d__distinct_ad_count
FROM s
)
