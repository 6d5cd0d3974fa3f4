-- 30-day interaction counts per article split by type (sorted, null first) at each daily tile end.
WITH t AS (SELECT aid, type, CAST(ts AS BIGINT) * 1000000 AS us FROM session_events WHERE aid IS NOT NULL),
d AS (SELECT DISTINCT aid, (us // 86400000000 + 1) * 86400000000 AS e FROM t)
SELECT d.aid, make_timestamp(d.e) AS "timestamp",
  (SELECT list({'type': type, 'count': n} ORDER BY type ASC NULLS FIRST)
     FROM (SELECT type, count(*) AS n FROM t WHERE t.aid = d.aid AND t.us >= d.e - 30 * 86400000000 AND t.us < d.e GROUP BY type)) AS interaction_count_30d_1d
FROM d
