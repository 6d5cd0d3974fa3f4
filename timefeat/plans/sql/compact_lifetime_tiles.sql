-- Per user, count, non-null amount count, sum and max over [2000-01-01, 2024-04-01).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("cutoff")) AS "cutoff") FROM (
WITH t AS (SELECT DISTINCT * FROM card_transactions
           WHERE "timestamp" >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00')
SELECT user_id, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS cutoff, count(*) AS transaction_count, count(amt) AS amt_count,
       sum(amt) AS amt_sum, max(amt) AS amt_max
FROM t GROUP BY user_id
)
