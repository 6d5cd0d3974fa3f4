-- Amount metrics over batch history before 2024-07-01 and stream records from it on, tile ends 2024-06-28 .. 2024-07-03.
WITH r AS (SELECT sequence_number, arrival_ts, TRY(decode(data)) AS txt FROM stream_records WHERE stream_name = 'transactions'),
j AS (SELECT sequence_number, arrival_ts, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js FROM r),
f AS (SELECT sequence_number, arrival_ts,
        json_extract_string(js, '$.user_id') AS user_id, json_extract_string(js, '$.transaction_id') AS transaction_id,
        json_extract_string(js, '$.category') AS category, json_extract_string(js, '$.amt') AS amt_t,
        json_extract_string(js, '$.is_fraud') AS is_fraud_t, json_extract_string(js, '$.merchant') AS merchant,
        json_extract_string(js, '$.merch_lat') AS lat_t, json_extract_string(js, '$.merch_long') AS long_t,
        json_extract_string(js, '$.timestamp') AS ts_t FROM j),
decoded AS (SELECT sequence_number, arrival_ts, user_id, transaction_id, category,
        CASE WHEN isfinite(TRY_CAST(amt_t AS DOUBLE)) THEN TRY_CAST(amt_t AS DOUBLE) END AS amt,
        CASE WHEN regexp_full_match(trim(is_fraud_t), '[+-]?\d+') THEN TRY_CAST(trim(is_fraud_t) AS BIGINT) END AS is_fraud,
        merchant,
        CASE WHEN isfinite(TRY_CAST(lat_t AS DOUBLE)) THEN TRY_CAST(lat_t AS DOUBLE) END AS merch_lat,
        CASE WHEN isfinite(TRY_CAST(long_t AS DOUBLE)) THEN TRY_CAST(long_t AS DOUBLE) END AS merch_long,
        CASE WHEN regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
               OR regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
             THEN TRY_CAST(replace(replace(ts_t, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS "timestamp"
      FROM f),
good AS (SELECT * FROM decoded WHERE "timestamp" IS NOT NULL),
tx AS (SELECT DISTINCT ON (transaction_id) *, epoch_us("timestamp") AS us FROM good ORDER BY transaction_id, sequence_number),
hist AS (SELECT DISTINCT user_id, transaction_id, amt, epoch_us("timestamp") AS us FROM card_transactions WHERE "timestamp" < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
live AS (SELECT user_id, transaction_id, amt, us FROM tx WHERE us >= epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00')),
e AS (SELECT DISTINCT ON (transaction_id) * FROM (SELECT * FROM hist UNION ALL SELECT * FROM live) WHERE user_id IS NOT NULL ORDER BY transaction_id),
s AS (SELECT DISTINCT user_id, (us // 600000000 + 1) * 600000000 AS t FROM e)
SELECT s.user_id, make_timestamp(s.t) AS "timestamp",
  (SELECT sum(amt) FROM e WHERE e.user_id = s.user_id AND e.us >= s.t - 3600000000 AND e.us < s.t) AS amt_sum_1h_10m,
  (SELECT avg(amt) FROM e WHERE e.user_id = s.user_id AND e.us >= s.t - 3600000000 AND e.us < s.t) AS amt_mean_1h_10m,
  (SELECT sum(amt) FROM e WHERE e.user_id = s.user_id AND e.us >= s.t - 86400000000 AND e.us < s.t) AS amt_sum_1d_10m,
  (SELECT avg(amt) FROM e WHERE e.user_id = s.user_id AND e.us >= s.t - 86400000000 AND e.us < s.t) AS amt_mean_1d_10m,
  (SELECT sum(amt) FROM e WHERE e.user_id = s.user_id AND e.us >= s.t - 259200000000 AND e.us < s.t) AS amt_sum_3d_10m,
  (SELECT avg(amt) FROM e WHERE e.user_id = s.user_id AND e.us >= s.t - 259200000000 AND e.us < s.t) AS amt_mean_3d_10m
FROM s
WHERE s.t >= epoch_us(TIMESTAMPTZ '2024-06-28 00:00:00+00') AND s.t <= epoch_us(TIMESTAMPTZ '2024-07-03 00:00:00+00')
