-- Latest click value pushed for each impression's keyword by its time, for 30 days.
-- Timestamps are returned as UTC date-times without a zone.
WITH i AS (SELECT row_number() OVER () AS n, auction_id, ad_id, content_keyword, epoch_us("timestamp") AS us FROM ad_impressions),
p AS (SELECT i.n, epoch_us(k."timestamp") AS us, k.clicked,
    row_number() OVER (PARTITION BY i.n ORDER BY k."timestamp" DESC, k.clicked DESC NULLS LAST) AS place
  FROM i JOIN keyword_click_pushes k ON k.content_keyword = i.content_keyword AND epoch_us(k."timestamp") <= i.us)
SELECT i.auction_id, i.ad_id, i.content_keyword, make_timestamp(i.us) AS "timestamp",
  CASE WHEN i.us < p.us + 30 * 86400000000 THEN p.clicked END AS keyword_clicks_latest__clicked
FROM i LEFT JOIN p ON p.n = i.n AND p.place = 1
