-- Per impression with a keyword, non-null click values of that keyword in (t - W, t] for W = 1 and 5 minutes.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH t AS (SELECT content_keyword, "timestamp", auction_id, ad_id, CAST(abs(clicked) AS INTEGER) AS clicked, epoch_us("timestamp") AS us
           FROM ad_impressions WHERE content_keyword IS NOT NULL)
SELECT s.content_keyword, s."timestamp", s.auction_id, s.ad_id,
  (SELECT count(clicked) FROM t WHERE t.content_keyword = s.content_keyword AND t.us > s.us - 60000000 AND t.us <= s.us) AS clicked_count_1m_continuous,
  (SELECT count(clicked) FROM t WHERE t.content_keyword = s.content_keyword AND t.us > s.us - 5 * 60000000 AND t.us <= s.us) AS clicked_count_5m_continuous
FROM t s
)
