, tt AS (
  SELECT DISTINCT ON (touch_id) * FROM (
    SELECT touch_id, 'impression' AS kind, user_id, event_time, advertiser_id, campaign_id, placement_id, site_id,
           '0' AS keyword_id, os_id, browser_id, city_id FROM ad_impressions
    UNION ALL
    SELECT touch_id, 'click', user_id, event_time, advertiser_id, campaign_id, placement_id, site_id, keyword_id,
           os_id, browser_id, city_id FROM ad_clicks)
  WHERE user_id IS NOT NULL AND user_id <> '0' AND advertiser_id IS NOT NULL
    AND event_time >= TIMESTAMP '2025-01-01' AND event_time < TIMESTAMP '2025-05-01'
  ORDER BY touch_id
)
SELECT touch_id, kind, user_id, event_time, CAST(event_time AS DATE) AS date, CAST(isoyear(event_time) AS VARCHAR) || lpad(CAST(week(event_time) AS VARCHAR), 2, '0') AS week, strftime(event_time, '%Y%m') AS month,
  advertiser_id, campaign_id, placement_id, site_id, keyword_id, os_id, browser_id, city_id FROM tt
