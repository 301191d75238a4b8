, prior AS (
  SELECT DISTINCT user_id FROM (
    SELECT user_id, event_time FROM ad_clicks
    UNION ALL SELECT user_id, event_time FROM site_activity WHERE event_id IN (1, 2))
  WHERE user_id IS NOT NULL AND user_id <> '0'
    AND event_time >= TIMESTAMP '2024-12-01' AND event_time < TIMESTAMP '2025-03-15'
)
SELECT user_id FROM prior
