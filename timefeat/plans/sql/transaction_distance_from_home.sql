-- Distance from each payment request's position to the user's home known at request time.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
WITH u AS (SELECT DISTINCT user_id, epoch_us(signup_timestamp) AS us, (epoch_us(signup_timestamp) // 86400000000 + 1) * 86400000000 AS vis, lat, long FROM fraud_users),
s AS (SELECT request_id, user_id, "timestamp", lat, long FROM scoring_requests WHERE kind = 'payment'),
h AS (SELECT s.*, (SELECT {'lat': arg_max_null(u.lat, u.us), 'long': arg_max_null(u.long, u.us), 'vis': arg_max_null(u.vis, u.us)} FROM u WHERE u.user_id = s.user_id AND u.vis <= epoch_us(s."timestamp")) AS hh FROM s),
v AS (SELECT h.*, CASE WHEN epoch_us("timestamp") < hh.vis + 3650 * 86400000000 THEN hh END AS home FROM h)
SELECT request_id, user_id, "timestamp", 2 * 6371.0088 * asin(sqrt(pow(sin(radians(home.lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(home.lat)) * pow(sin(radians(home.long - long) / 2), 2))) AS transaction_distance_from_home__dist_km FROM v
)
