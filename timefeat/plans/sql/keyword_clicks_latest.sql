-- Latest pushed click value per keyword: greatest timestamp, then greatest click (null lowest).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
SELECT content_keyword, arg_max_null("timestamp", ("timestamp", coalesce(clicked, -9223372036854775808), clicked IS NOT NULL)) AS "timestamp",
       arg_max_null(clicked, ("timestamp", clicked IS NOT NULL, coalesce(clicked, -9223372036854775808))) AS clicked
FROM keyword_click_pushes WHERE content_keyword IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY content_keyword
)
