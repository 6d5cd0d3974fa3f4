-- Fraud features per user as lookups would return them for a spine row (user_id, 2024-07-01 00:00 UTC).
WITH ids AS (SELECT user_id FROM card_transactions UNION SELECT user_id FROM fraud_users UNION SELECT user_id FROM user_login_counts),
s AS (SELECT user_id, epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') AS t FROM ids WHERE user_id IS NOT NULL),
tx AS (SELECT DISTINCT user_id, transaction_id, amt, epoch_us("timestamp") AS us, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS vis FROM card_transactions),
lt AS (SELECT s.user_id, arg_max_null(tx.amt, (tx.us, tx.transaction_id)) AS amt, arg_max_null(tx.vis, (tx.us, tx.transaction_id)) AS vis
       FROM s JOIN tx ON tx.user_id = s.user_id AND tx.vis <= s.t GROUP BY s.user_id),
u AS (SELECT DISTINCT user_id, epoch_us(signup_timestamp) AS us, (epoch_us(signup_timestamp) // 86400000000 + 1) * 86400000000 AS vis,
        CASE left(CAST(cc_num AS VARCHAR), 1) WHEN '4' THEN 'Visa' WHEN '5' THEN 'MasterCard' WHEN '6' THEN 'Discover' ELSE 'other' END AS issuer
      FROM fraud_users),
ci AS (SELECT s.user_id, arg_max_null(u.issuer, u.us) AS issuer, arg_max_null(u.vis, u.us) AS vis
       FROM s JOIN u ON u.user_id = s.user_id AND u.vis <= s.t GROUP BY s.user_id),
l AS (SELECT DISTINCT user_id, epoch_us("timestamp") AS us, user_login_count_7d FROM user_login_counts),
lc AS (SELECT s.user_id, arg_max_null(l.user_login_count_7d, l.us) AS c7, max(l.us) AS us
       FROM s JOIN l ON l.user_id = s.user_id AND l.us <= s.t GROUP BY s.user_id)
SELECT s.user_id,
  CASE WHEN s.t < lt.vis + 30 * 86400000000 THEN lt.amt END AS last_transaction_amount__amt,
  CASE WHEN s.t < ci.vis + 3650 * 86400000000 THEN ci.issuer END AS user_credit_card_issuer__credit_card_issuer,
  CASE WHEN s.t < lc.us + 7 * 86400000000 THEN lc.c7 END AS user_login_counts__user_login_count_7d,
  (SELECT count(*) FROM tx WHERE tx.user_id = s.user_id AND tx.us >= s.t - 86400000000 AND tx.us < s.t) AS user_transaction_counts__transaction_count_1d_1d,
  (SELECT count(*) FROM tx WHERE tx.user_id = s.user_id AND tx.us >= s.t - 30 * 86400000000 AND tx.us < s.t) AS user_transaction_counts__transaction_count_30d_1d,
  (SELECT count(*) FROM tx WHERE tx.user_id = s.user_id AND tx.us >= s.t - 90 * 86400000000 AND tx.us < s.t) AS user_transaction_counts__transaction_count_90d_1d
FROM s LEFT JOIN lt ON lt.user_id = s.user_id LEFT JOIN ci ON ci.user_id = s.user_id LEFT JOIN lc ON lc.user_id = s.user_id
