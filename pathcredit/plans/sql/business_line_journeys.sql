WITH line_advertisers AS (
  SELECT DISTINCT s.advertiser_id FROM advertiser_spots s
  WHERE s.spot_id IN (SELECT spot_id FROM activity_categories WHERE report_name IN ('Online Store'))
),
ad_impressions AS (SELECT * FROM ad_impressions WHERE advertiser_id IN (SELECT advertiser_id FROM line_advertisers)),
ad_clicks AS (SELECT * FROM ad_clicks WHERE advertiser_id IN (SELECT advertiser_id FROM line_advertisers)),
site_activity AS (
  SELECT a.* REPLACE (
      CASE WHEN a.activity_type IS NULL OR a.activity_type = '' THEN c.activity_type ELSE a.activity_type END AS activity_type,
      CASE WHEN a.activity_sub_type IS NULL OR a.activity_sub_type = '' THEN c.activity_sub_type ELSE a.activity_sub_type END
        AS activity_sub_type)
  FROM site_activity a LEFT JOIN activity_categories c ON a.activity_id = c.activity_id
  WHERE EXISTS (
    SELECT 1 FROM activity_categories k
    WHERE k.report_name IN ('Online Store') AND k.spot_id = a.spot_id
      AND k.activity_type = CASE WHEN a.activity_type IS NULL OR a.activity_type = '' THEN c.activity_type ELSE a.activity_type END
      AND k.activity_sub_type = CASE WHEN a.activity_sub_type IS NULL OR a.activity_sub_type = '' THEN c.activity_sub_type
                                     ELSE a.activity_sub_type END)
)
-- study --
SELECT touch_id, user_id, event_time, kind, channel, sub_channel, converted, conv_time FROM journeys
