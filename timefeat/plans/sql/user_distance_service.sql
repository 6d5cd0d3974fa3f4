-- Both distance features of each transfer request.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH u AS (SELECT DISTINCT user_id, epoch_us(signup_timestamp) AS us, (epoch_us(signup_timestamp) // 86400000000 + 1) * 86400000000 AS vis, lat, long FROM fraud_users),
s AS (SELECT request_id, user_id, recipient_id, "timestamp", lat, long FROM scoring_requests WHERE kind = 'transfer'),
h AS (SELECT s.*, (SELECT {'lat': arg_max_null(u.lat, u.us), 'long': arg_max_null(u.long, u.us), 'vis': arg_max_null(u.vis, u.us)} FROM u WHERE u.user_id = s.user_id AND u.vis <= epoch_us(s."timestamp")) AS hs, (SELECT {'lat': arg_max_null(u.lat, u.us), 'long': arg_max_null(u.long, u.us), 'vis': arg_max_null(u.vis, u.us)} FROM u WHERE u.user_id = s.recipient_id AND u.vis <= epoch_us(s."timestamp")) AS hr FROM s),
v AS (SELECT h.*, CASE WHEN epoch_us("timestamp") < hs.vis + 3650 * 86400000000 THEN hs END AS a,
                   CASE WHEN epoch_us("timestamp") < hr.vis + 3650 * 86400000000 THEN hr END AS b FROM h)
SELECT request_id, user_id, recipient_id, "timestamp",
  2 * 6371.0088 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2))) AS user_to_user_distance__dist_km,
  2 * 6371.0088 * asin(sqrt(pow(sin(radians(a.lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(a.lat)) * pow(sin(radians(a.long - long) / 2), 2))) AS transaction_distance_from_home__dist_km
FROM v
)
