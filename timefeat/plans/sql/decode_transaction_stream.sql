-- Good records of the transactions stream decoded into typed rows (retries kept).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("arrival_ts")) AS "arrival_ts") FROM (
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
tx AS (SELECT DISTINCT ON (transaction_id) *, epoch_us("timestamp") AS us FROM good ORDER BY transaction_id, sequence_number)
SELECT sequence_number, arrival_ts, user_id, transaction_id, category, amt, is_fraud, merchant, merch_lat, merch_long, "timestamp" FROM good
)
