, st AS (
  SELECT DISTINCT touch_id, 'impression' AS kind, user_id, event_time, placement_id FROM ad_impressions
  UNION ALL
  SELECT DISTINCT touch_id, 'click', user_id, event_time, placement_id FROM ad_clicks
), sl AS (
  SELECT s.*, CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.channel END AS channel,
    CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.sub_channel END AS sub_channel
  FROM st s LEFT JOIN hier h ON s.placement_id = h.placement_id
  WHERE s.user_id IS NOT NULL AND s.user_id <> '0'
)
SELECT CAST(event_time AS DATE) AS date, channel, sub_channel, count(DISTINCT touch_id) FILTER (WHERE kind = 'impression') AS impressions,
  count(DISTINCT touch_id) FILTER (WHERE kind = 'click') AS clicks
FROM sl GROUP BY ALL
