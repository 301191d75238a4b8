WITH unbooked AS (
  SELECT DISTINCT campaign_id FROM (SELECT campaign_id FROM ad_impressions UNION ALL SELECT campaign_id FROM ad_clicks)
  WHERE campaign_id IS NOT NULL AND campaign_id <> 0
    AND campaign_id NOT IN (SELECT campaign_id FROM placement_hierarchy WHERE campaign_id IS NOT NULL)
),
ad_impressions AS (SELECT * FROM ad_impressions WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM unbooked)),
ad_clicks AS (SELECT * FROM ad_clicks WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM unbooked)),
site_activity AS (SELECT * FROM site_activity WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM unbooked))
-- study --
SELECT touch_id, user_id, event_time, kind, channel, sub_channel, converted, conv_time FROM journeys
