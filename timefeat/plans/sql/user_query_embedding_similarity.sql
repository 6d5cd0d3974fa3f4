-- Cosine similarity of each ad query's vector and the user's latest embedding (-1.0 when missing).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH es AS (SELECT DISTINCT user_id AS k, epoch_us("timestamp") AS us, user_embedding AS vec FROM user_embedding_rows),
s AS (SELECT request_id, user_id, "timestamp", query_embedding FROM scoring_requests WHERE kind = 'ad_query'),
h AS (SELECT s.*, (SELECT {'v': arg_max_null(e.vec, e.us), 'us': max(e.us)} FROM es e WHERE e.k = s.user_id AND e.us <= epoch_us(s."timestamp")) AS hu FROM s),
v AS (SELECT h.*, CASE WHEN epoch_us("timestamp") < hu.us + 10 * 86400000000 THEN hu.v END AS uv FROM h)
SELECT request_id, user_id, "timestamp", CASE WHEN query_embedding IS NULL OR uv IS NULL THEN -1.0
       WHEN len(query_embedding) != len(uv) THEN NULL
       WHEN list_sum(list_transform(query_embedding, lambda x: x * x)) = 0 OR list_sum(list_transform(uv, lambda x: x * x)) = 0 THEN NULL
       ELSE list_sum(list_transform(list_zip(query_embedding, uv), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(query_embedding, lambda x: x * x))) * sqrt(list_sum(list_transform(uv, lambda x: x * x)))) END AS user_query_embedding_similarity__cosine_similarity FROM v
)
