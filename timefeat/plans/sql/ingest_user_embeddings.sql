-- Stored user embedding feature rows: one per (user, time), rows without key or time rejected.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
SELECT DISTINCT user_id, "timestamp", user_embedding FROM user_embedding_rows WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
