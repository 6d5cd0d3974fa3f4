-- 30-day sum and mean of amounts per user for each of the 14 categories (exact match) at each daily tile end.
WITH t AS (SELECT DISTINCT * FROM card_transactions),
d AS (SELECT DISTINCT user_id, (epoch_us("timestamp") // 86400000000 + 1) * 86400000000 AS e FROM t)
SELECT d.user_id, make_timestamp(d.e) AS "timestamp",
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'gas_transport' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS gas_transport_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'gas_transport' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS gas_transport_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'home' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS home_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'home' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS home_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'kids_pets' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS kids_pets_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'kids_pets' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS kids_pets_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'shopping_pos' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS shopping_pos_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'shopping_pos' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS shopping_pos_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'grocery_pos' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS grocery_pos_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'grocery_pos' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS grocery_pos_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'shopping_net' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS shopping_net_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'shopping_net' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS shopping_net_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'food_dining' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS food_dining_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'food_dining' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS food_dining_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'entertainment' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS entertainment_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'entertainment' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS entertainment_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'personal_care' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS personal_care_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'personal_care' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS personal_care_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'health_fitness' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS health_fitness_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'health_fitness' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS health_fitness_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'misc_pos' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS misc_pos_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'misc_pos' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS misc_pos_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'misc_net' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS misc_net_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'misc_net' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS misc_net_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'travel' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS travel_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'travel' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS travel_amt_mean_30d_1d,
  (SELECT sum(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'grocery_net' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS grocery_net_amt_sum_30d_1d,
  (SELECT avg(amt) FROM t WHERE t.user_id = d.user_id AND t.category = 'grocery_net' AND epoch_us(t."timestamp") >= d.e - 30 * 86400000000 AND epoch_us(t."timestamp") < d.e) AS grocery_net_amt_mean_30d_1d
FROM d
