-- Adult flag of the user's latest transaction published before each payment request, for 100 days.
-- A day's flags are published when it ends. Timestamps are returned as UTC date-times without a zone.
WITH s AS (SELECT row_number() OVER () AS n, request_id, user_id, epoch_us("timestamp") AS us FROM scoring_requests WHERE kind = 'payment'),
t AS (SELECT DISTINCT transaction_id, user_id, epoch_us("timestamp") AS us FROM card_transactions),
f AS (SELECT DISTINCT t.*, u.signup_timestamp, (t.us // 86400000000 + 1) * 86400000000 AS published,
    CASE WHEN regexp_full_match(u.dob, '\d{4}-\d{2}-\d{2}')
          AND date_diff('day', try_strptime(u.dob, '%Y-%m-%d')::DATE, make_timestamp(t.us)::DATE) > 6570
         THEN 1 ELSE 0 END::INTEGER AS user_is_adult
  FROM t JOIN fraud_users u ON t.user_id = u.user_id),
p AS (SELECT s.n, f.published, f.user_is_adult,
    row_number() OVER (PARTITION BY s.n ORDER BY f.us DESC, f.transaction_id DESC NULLS LAST, f.signup_timestamp DESC NULLS LAST, f.user_is_adult DESC) AS place
  FROM s JOIN f ON f.user_id = s.user_id AND f.published <= s.us)
SELECT s.request_id, s.user_id, make_timestamp(s.us) AS "timestamp",
  CASE WHEN s.us < p.published + 100 * 86400000000 THEN p.user_is_adult END AS transaction_user_is_adult__user_is_adult
FROM s LEFT JOIN p ON p.n = s.n AND p.place = 1
