-- The ten ads most similar to each ad user at every UTC midnight, by the latest embeddings of at most ten days before.
-- Timestamps are returned as UTC date-times without a zone.
WITH u AS (SELECT DISTINCT user_id, epoch_us("timestamp") AS us, user_embedding AS v FROM user_embedding_rows),
a AS (SELECT DISTINCT ad_id, epoch_us("timestamp") AS us, ad_embedding AS v FROM ad_embedding_rows),
span AS (SELECT min(us) // 86400000000 AS lo, max(us) // 86400000000 + 11 AS hi FROM (SELECT us FROM u UNION ALL SELECT us FROM a)),
days AS (SELECT unnest(range(lo, hi + 1)) * 86400000000 AS t FROM span),
ud AS (SELECT user_id, t, v FROM u, days WHERE us <= t AND t < us + 10 * 86400000000
       AND NOT EXISTS (SELECT 1 FROM u later WHERE later.user_id = u.user_id AND later.us > u.us AND later.us <= t)),
ad AS (SELECT ad_id, t, v FROM a, days WHERE us <= t AND t < us + 10 * 86400000000
       AND NOT EXISTS (SELECT 1 FROM a later WHERE later.ad_id = a.ad_id AND later.us > a.us AND later.us <= t)),
un AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM ud WHERE len(list_filter(v, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
an AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM ad WHERE len(list_filter(v, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
p AS (SELECT user_id, t, ad_id, list_sum(list_transform(list_zip(un.v, an.v), lambda z: z[1] * z[2])) / (un.norm * an.norm) AS s
      FROM un JOIN an USING (t) WHERE len(un.v) = len(an.v) AND un.norm > 0 AND an.norm > 0)
SELECT user_id, make_timestamp(t) AS "timestamp", CAST(row_number() OVER (PARTITION BY user_id, t ORDER BY round(s, 9) DESC, ad_id) AS INT) AS rank,
       ad_id, s AS cosine_similarity
FROM p QUALIFY rank <= 10
