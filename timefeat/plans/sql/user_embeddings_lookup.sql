-- Latest pushed user embedding at each ad query request's time; 10-day expiry.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH es AS (SELECT DISTINCT user_id AS k, epoch_us("timestamp") AS us, user_embedding AS vec FROM user_embedding_rows),
s AS (SELECT request_id, user_id, "timestamp" FROM scoring_requests WHERE kind = 'ad_query'),
h AS (SELECT s.*, (SELECT {'v': arg_max_null(e.vec, e.us), 'us': max(e.us)} FROM es e WHERE e.k = s.user_id AND e.us <= epoch_us(s."timestamp")) AS hu FROM s)
SELECT request_id, user_id, "timestamp", CASE WHEN epoch_us("timestamp") < hu.us + 10 * 86400000000 THEN hu.v END AS user_embeddings__user_embedding FROM h
)
