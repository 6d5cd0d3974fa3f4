-- Good records of the ad impression stream decoded into typed rows (datestr dropped, retries kept).
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("arrival_ts")) AS "arrival_ts") FROM (
WITH r AS (SELECT sequence_number, arrival_ts, TRY(decode(data)) AS txt FROM stream_records WHERE stream_name = 'ad-impressions-2'),
j AS (SELECT sequence_number, arrival_ts, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js FROM r),
decoded AS (SELECT sequence_number, arrival_ts,
   CASE WHEN regexp_full_match(trim(json_extract_string(js, '$.clicked')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(js, '$.clicked')) AS BIGINT) END AS clicked,
   json_extract_string(js, '$.auction_id') AS auction_id,
   CASE WHEN regexp_full_match(trim(json_extract_string(js, '$.num_ads_bid')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(js, '$.num_ads_bid')) AS BIGINT) END AS num_ads_bid,
   CASE WHEN regexp_full_match(trim(json_extract_string(js, '$.ad_id')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(js, '$.ad_id')) AS BIGINT) END AS ad_id,
   CASE WHEN regexp_full_match(trim(json_extract_string(js, '$.ad_campaign_id')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(js, '$.ad_campaign_id')) AS BIGINT) END AS ad_campaign_id,
   json_extract_string(js, '$.partner_domain_name') AS partner_domain_name,
   json_extract_string(js, '$.content_keyword') AS content_keyword,
   CASE WHEN regexp_full_match(trim(json_extract_string(js, '$.ad_content_id')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(js, '$.ad_content_id')) AS BIGINT) END AS ad_content_id,
   json_extract_string(js, '$.ad_group_id') AS ad_group_id,
   json_extract_string(js, '$.ad_display_placement') AS ad_display_placement,
   CASE WHEN regexp_full_match(trim(json_extract_string(js, '$.ad_destination_domain_id')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(js, '$.ad_destination_domain_id')) AS BIGINT) END AS ad_destination_domain_id,
   CASE WHEN regexp_full_match(trim(json_extract_string(js, '$.partner_id')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(js, '$.partner_id')) AS BIGINT) END AS partner_id,
   CASE json_extract_string(js, '$.is_pwa') WHEN 'True' THEN true WHEN 'False' THEN false END AS is_pwa,
   json_extract_string(js, '$.user_uuid') AS user_uuid,
   CASE WHEN regexp_full_match(json_extract_string(js, '$.timestamp'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS TIMESTAMP) END AS "timestamp" FROM j),
good AS (SELECT * FROM decoded WHERE "timestamp" IS NOT NULL)
SELECT sequence_number, arrival_ts, clicked, auction_id, num_ads_bid, ad_id, ad_campaign_id, partner_domain_name, content_keyword, ad_content_id, ad_group_id, ad_display_placement, ad_destination_domain_id, partner_id, is_pwa, user_uuid, "timestamp" FROM good
)
