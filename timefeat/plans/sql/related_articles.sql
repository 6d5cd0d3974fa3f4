-- The twenty articles that share the most sessions with each article.
WITH e AS (SELECT DISTINCT session, aid FROM session_events WHERE aid IS NOT NULL),
p AS (SELECT a.aid, b.aid AS related_aid, count(*) AS session_count FROM e a JOIN e b ON a.session = b.session AND a.aid <> b.aid GROUP BY ALL)
SELECT aid, CAST(row_number() OVER (PARTITION BY aid ORDER BY session_count DESC, related_aid) AS INT) AS rank, related_aid, session_count
FROM p QUALIFY rank <= 20
