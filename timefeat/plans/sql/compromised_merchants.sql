-- Customers per merchant and day, and those with a fraud at another merchant within the 30 days after a purchase.
WITH t AS (SELECT DISTINCT * FROM card_transactions WHERE merchant IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT user_id, merchant, epoch_us("timestamp") AS us FROM t WHERE is_fraud = 1),
hit AS (
  SELECT DISTINCT t.transaction_id FROM t JOIN f ON t.user_id = f.user_id AND t.merchant <> f.merchant
    AND f.us > epoch_us(t."timestamp") AND f.us <= epoch_us(t."timestamp") + 30 * 86400000000
)
SELECT merchant, CAST(make_timestamp(epoch_us("timestamp") // 86400000000 * 86400000000) AS DATE) AS day,
  count(DISTINCT user_id) AS customer_count,
  count(DISTINCT CASE WHEN transaction_id IN (SELECT transaction_id FROM hit) THEN user_id END) AS defrauded_count
FROM t GROUP BY ALL
