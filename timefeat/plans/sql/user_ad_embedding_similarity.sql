-- Cosine similarity of the user's and the ad's latest embeddings at each ad query (-1.0 when missing).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH es AS (SELECT DISTINCT user_id AS k, epoch_us("timestamp") AS us, user_embedding AS vec FROM user_embedding_rows),
as_ AS (SELECT DISTINCT ad_id AS k, epoch_us("timestamp") AS us, ad_embedding AS vec FROM ad_embedding_rows),
s AS (SELECT request_id, user_id, ad_id, "timestamp" FROM scoring_requests WHERE kind = 'ad_query'),
h AS (SELECT s.*, (SELECT {'v': arg_max_null(e.vec, e.us), 'us': max(e.us)} FROM es e WHERE e.k = s.user_id AND e.us <= epoch_us(s."timestamp")) AS hu, (SELECT {'v': arg_max_null(a.vec, a.us), 'us': max(a.us)} FROM as_ a WHERE a.k = s.ad_id AND a.us <= epoch_us(s."timestamp")) AS ha FROM s),
v AS (SELECT h.*, CASE WHEN epoch_us("timestamp") < hu.us + 10 * 86400000000 THEN hu.v END AS uv,
                  CASE WHEN epoch_us("timestamp") < ha.us + 10 * 86400000000 THEN ha.v END AS av FROM h)
SELECT request_id, user_id, ad_id, "timestamp", CASE WHEN uv IS NULL OR av IS NULL THEN -1.0
       WHEN len(uv) != len(av) THEN NULL
       WHEN list_sum(list_transform(uv, lambda x: x * x)) = 0 OR list_sum(list_transform(av, lambda x: x * x)) = 0 THEN NULL
       ELSE list_sum(list_transform(list_zip(uv, av), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(uv, lambda x: x * x))) * sqrt(list_sum(list_transform(av, lambda x: x * x)))) END AS user_ad_embedding_similarity__cosine_similarity FROM v
)
