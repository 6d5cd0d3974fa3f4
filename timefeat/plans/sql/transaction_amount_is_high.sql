-- Payment requests scored with amount strictly above 100.
SELECT request_id, amt, amt > 100 AS transaction_amount_is_high__transaction_amount_is_high
FROM scoring_requests WHERE kind = 'payment'
