-- Stored ad embedding feature rows: one per (ad, time), rows without key or time rejected.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
SELECT DISTINCT ad_id, "timestamp", ad_embedding FROM ad_embedding_rows WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL
)
