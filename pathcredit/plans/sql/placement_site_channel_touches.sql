, kh AS (
  SELECT DISTINCT match_value, placement_id, replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS channel, replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS sub_channel
  FROM keyword_hierarchy
), sk AS (SELECT DISTINCT keyword_id, search_campaign FROM search_keywords),
kl AS (SELECT DISTINCT sk.keyword_id, kh.channel, kh.sub_channel FROM sk JOIN kh ON sk.search_campaign = kh.match_value),
hs AS (
  SELECT DISTINCT placement_id, site_id, replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS channel, replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS sub_channel
  FROM placement_hierarchy
),
lab AS (
  SELECT s.*,
    CASE WHEN k.keyword_id IS NULL THEN 'Paid_Search' ELSE k.channel END AS channel,
    CASE WHEN k.keyword_id IS NULL THEN 'Other' ELSE k.sub_channel END AS sub_channel
  FROM (SELECT * FROM scoped WHERE kind = 'click' AND keyword_id IS NOT NULL AND keyword_id <> '' AND keyword_id <> '0' AND keyword_id IN (SELECT keyword_id FROM search_keywords)) s
  LEFT JOIN kl k ON s.keyword_id = k.keyword_id
  UNION ALL
  SELECT r.*,
    CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.channel END,
    CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.sub_channel END
  FROM (SELECT * FROM scoped WHERE NOT coalesce(kind = 'click' AND keyword_id IS NOT NULL AND keyword_id <> '' AND keyword_id <> '0', false)) r
  LEFT JOIN hs h ON r.placement_id = h.placement_id AND r.site_id = h.site_id
), dd AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, channel, sub_channel, event_time
                                 ORDER BY CASE WHEN kind = 'click' THEN 0 ELSE 1 END, touch_id) AS rn
    FROM lab) WHERE rn = 1)
SELECT touch_id, user_id, event_time, kind, placement_id, site_id, channel, sub_channel FROM dd
