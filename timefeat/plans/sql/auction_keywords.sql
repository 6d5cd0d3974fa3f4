-- Keyword list, its length and whether it holds 'bitcoin', per distinct (auction, time).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH a AS (SELECT DISTINCT auction_id, "timestamp", content_keyword FROM ad_impressions)
SELECT auction_id, "timestamp", string_split(content_keyword, ' ') AS keyword_list,
  CAST(len(string_split(content_keyword, ' ')) AS INTEGER) AS num_keywords,
  list_contains(string_split(content_keyword, ' '), 'bitcoin') AS keyword_contains_bitcoin
FROM a
)
