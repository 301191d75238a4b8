, i AS (SELECT CAST(event_time AS DATE) AS date, placement_id, count(DISTINCT touch_id) AS n FROM ad_impressions GROUP BY ALL),
c AS (SELECT CAST(event_time AS DATE) AS date, placement_id, count(DISTINCT touch_id) AS n FROM ad_clicks GROUP BY ALL),
l AS (
  SELECT coalesce(i.date, c.date) AS date, coalesce(i.placement_id, c.placement_id) AS placement_id, coalesce(i.n, 0) AS li, coalesce(c.n, 0) AS lc
  FROM i FULL JOIN c ON i.date = c.date AND i.placement_id = c.placement_id
)
SELECT coalesce(l.date, d.date) AS date, coalesce(l.placement_id, d.placement_id) AS placement_id,
  CASE WHEN l.date IS NULL THEN 'delivery' WHEN d.date IS NULL THEN 'logs' ELSE 'both' END AS source,
  coalesce(li, 0) AS logged_impressions, coalesce(impressions, 0) AS delivered_impressions, coalesce(li, 0) - coalesce(impressions, 0) AS impression_gap,
  coalesce(lc, 0) AS logged_clicks, coalesce(clicks, 0) AS delivered_clicks, coalesce(lc, 0) - coalesce(clicks, 0) AS click_gap
FROM l FULL JOIN placement_delivery d ON l.date = d.date AND l.placement_id = d.placement_id
