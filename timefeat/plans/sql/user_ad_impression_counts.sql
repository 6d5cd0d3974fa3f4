-- Impressions per (ad user, ad) over 1 hour, 1 day and 3 days at each hourly tile end.
WITH t AS (SELECT user_uuid AS user_id, ad_id, clicked, epoch_us("timestamp") AS us FROM ad_impressions),
d AS (SELECT DISTINCT user_id, ad_id, (us // 3600000000 + 1) * 3600000000 AS e FROM t)
SELECT d.user_id, d.ad_id, make_timestamp(d.e) AS "timestamp",
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND t.ad_id = d.ad_id AND t.us >= d.e - 3600000000 AND t.us < d.e) AS impression_count_1h_1h,
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND t.ad_id = d.ad_id AND t.us >= d.e - 86400000000 AND t.us < d.e) AS impression_count_1d_1h,
  (SELECT count(*) FROM t WHERE t.user_id = d.user_id AND t.ad_id = d.ad_id AND t.us >= d.e - 259200000000 AND t.us < d.e) AS impression_count_3d_1h
FROM d
