-- Ad impressions from 2024-02-10 UTC on, repeats kept, without datestr.
-- Timestamps are returned as UTC date-times without a zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM (
SELECT clicked, auction_id, num_ads_bid, ad_id, ad_campaign_id, partner_domain_name, content_keyword, ad_content_id, ad_group_id,
       ad_display_placement, ad_destination_domain_id, partner_id, is_pwa, user_uuid, "timestamp"
FROM ad_impressions WHERE "timestamp" >= TIMESTAMPTZ '2024-02-10 00:00:00+00'
)
