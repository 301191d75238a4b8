, lines AS (
  SELECT DISTINCT touch_id, user_id, kind, placement_id, keyword_id,
    kind = 'click' AND coalesce(keyword_id, '') NOT IN ('', '0') AS search
  FROM scoped
),
campaigns AS (SELECT DISTINCT keyword_id, search_campaign FROM search_keywords WHERE search_campaign IS NOT NULL),
matched AS (SELECT DISTINCT keyword_id FROM campaigns WHERE search_campaign IN (SELECT match_value FROM keyword_hierarchy)),
gaps AS (
  SELECT 'placement_hierarchy' AS file, CAST(placement_id AS VARCHAR) AS value, touch_id, user_id, kind
  FROM lines WHERE NOT search AND placement_id NOT IN (SELECT placement_id FROM placement_hierarchy)
  UNION ALL
  SELECT 'search_keywords', keyword_id, touch_id, user_id, kind
  FROM lines WHERE search AND keyword_id NOT IN (SELECT keyword_id FROM campaigns)
  UNION ALL
  SELECT 'keyword_hierarchy', search_campaign, touch_id, user_id, kind
  FROM lines JOIN campaigns USING (keyword_id) WHERE search AND keyword_id NOT IN (SELECT keyword_id FROM matched)
)
SELECT file, value, count(DISTINCT touch_id) FILTER (WHERE kind = 'impression') AS impressions,
  count(DISTINCT touch_id) FILTER (WHERE kind = 'click') AS clicks, count(DISTINCT user_id) AS users
FROM gaps GROUP BY file, value
