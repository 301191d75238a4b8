, prior AS (
  SELECT DISTINCT user_id FROM (
    SELECT user_id, event_time FROM ad_clicks
    UNION ALL SELECT user_id, event_time FROM site_activity WHERE event_id IN (1, 2))
  WHERE user_id IS NOT NULL AND user_id <> '0'
    AND event_time >= TIMESTAMP '2024-12-01' AND event_time < TIMESTAMP '2025-03-15'
), outc AS (
  SELECT user_id, arg_min(event_time, (event_time, conversion_id)) AS conv_time FROM conv
  WHERE event_time >= TIMESTAMP '2025-03-15' AND event_time < TIMESTAMP '2025-05-01'
  GROUP BY user_id),
imps AS (SELECT * FROM mapped WHERE kind = 'impression' AND user_id NOT IN (SELECT user_id FROM prior)),
cu AS (
  SELECT o.user_id, o.conv_time FROM outc o
  WHERE o.user_id NOT IN (SELECT user_id FROM prior)
    AND EXISTS (SELECT 1 FROM imps i WHERE i.user_id = o.user_id AND i.event_time < o.conv_time)
)
SELECT i.touch_id, i.user_id, i.event_time, i.channel, i.sub_channel, c.conv_time IS NOT NULL AS converted, c.conv_time
FROM imps i LEFT JOIN cu c ON i.user_id = c.user_id
WHERE c.conv_time IS NULL OR i.event_time < c.conv_time
