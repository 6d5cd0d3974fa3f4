-- Daily transaction counts published before all transactions had landed, with the right counts.
WITH t AS (SELECT DISTINCT * FROM card_transactions),
e AS (
  SELECT user_id, epoch_us("timestamp") // 86400000000 + 1 AS day_end,
    date_diff('day', DATE '1970-01-01', TRY_CAST(partition_0 || '-' || partition_1 || '-' || partition_2 AS DATE)) AS landed
  FROM t WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
d AS (SELECT DISTINCT user_id, day_end AS p FROM e),
c AS (
  SELECT d.user_id, d.p,
    count(*) FILTER (e.day_end = d.p) AS c1,
    count(*) FILTER (e.day_end > d.p - 30) AS c30,
    count(*) AS c90,
    count(*) FILTER (e.day_end = d.p AND coalesce(e.landed < d.p, true)) AS p1,
    count(*) FILTER (e.day_end > d.p - 30 AND coalesce(e.landed < d.p, true)) AS p30,
    count(*) FILTER (coalesce(e.landed < d.p, true)) AS p90
  FROM d JOIN e ON e.user_id = d.user_id AND e.day_end <= d.p AND e.day_end > d.p - 90
  GROUP BY d.user_id, d.p
)
SELECT user_id, make_timestamp(p * 86400000000) AS "timestamp",
  c1 AS transaction_count_1d_1d, c30 AS transaction_count_30d_1d, c90 AS transaction_count_90d_1d,
  CASE WHEN p1 > 0 THEN p1 END AS published_transaction_count_1d_1d,
  CASE WHEN p1 > 0 THEN p30 END AS published_transaction_count_30d_1d,
  CASE WHEN p1 > 0 THEN p90 END AS published_transaction_count_90d_1d
FROM c WHERE c1 <> p1 OR c30 <> p30 OR c90 <> p90
