-- Pushed keyword clicks with a key and a time, landed unchanged (repeats kept).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
SELECT content_keyword, "timestamp", clicked FROM keyword_click_pushes WHERE content_keyword IS NOT NULL AND "timestamp" IS NOT NULL
)
