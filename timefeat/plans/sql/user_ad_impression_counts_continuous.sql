-- Per impression, the (user, ad) pair's impressions in (t - W, t] for W = 1 hour, 1 day, 3 days.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH t AS (SELECT user_uuid AS user_id, ad_id, clicked, auction_id, "timestamp", epoch_us("timestamp") AS us FROM ad_impressions)
SELECT s.user_id, s.ad_id, s."timestamp", s.auction_id,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.ad_id = s.ad_id AND t.us > s.us - 3600000000 AND t.us <= s.us) AS impression_count_1h_continuous,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.ad_id = s.ad_id AND t.us > s.us - 86400000000 AND t.us <= s.us) AS impression_count_1d_continuous,
  (SELECT count(*) FROM t WHERE t.user_id = s.user_id AND t.ad_id = s.ad_id AND t.us > s.us - 259200000000 AND t.us <= s.us) AS impression_count_3d_continuous
FROM t s
)
