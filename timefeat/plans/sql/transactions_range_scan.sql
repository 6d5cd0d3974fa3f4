-- Card transactions with 2024-03-01 <= timestamp < 2024-04-01 UTC, repeats kept.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
SELECT user_id, transaction_id, category, amt, is_fraud, merchant, merch_lat, merch_long, "timestamp" FROM card_transactions
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
