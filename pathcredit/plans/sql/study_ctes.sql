-- Study stages with the default settings, written for DuckDB over the raw tables.
-- Warm-up 2025-03-01..03-14, main period 2025-03-15..04-30, conversions are
-- resolved sub-type 'purchase', labels by placement with 'Other' when unmapped.
WITH hier AS (
  SELECT DISTINCT placement_id,
    replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS channel,
    replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS sub_channel
  FROM placement_hierarchy
),
raw_touches AS (
  SELECT touch_id, user_id, event_time, 'impression' AS kind, placement_id, CAST(NULL AS VARCHAR) AS keyword_id,
         os_id, browser_id, city_id, site_id, campaign_id, advertiser_id
  FROM ad_impressions
  UNION ALL
  SELECT touch_id, user_id, event_time, 'click' AS kind, placement_id, keyword_id, os_id, browser_id, city_id,
         site_id, campaign_id, advertiser_id
  FROM ad_clicks
),
scoped AS (
  SELECT * FROM raw_touches
  WHERE user_id IS NOT NULL AND user_id <> '0'
    AND event_time >= TIMESTAMP '2025-03-01' AND event_time < TIMESTAMP '2025-05-01'
),
labelled AS (
  SELECT s.*,
    CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.channel END AS channel,
    CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.sub_channel END AS sub_channel
  FROM scoped s LEFT JOIN hier h ON s.placement_id = h.placement_id
),
mapped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, channel, sub_channel, event_time
                                 ORDER BY CASE WHEN kind = 'click' THEN 0 ELSE 1 END, touch_id) AS rn
    FROM labelled) WHERE rn = 1
),
conv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.conversion_id, a.user_id, a.event_time, a.activity_id,
      CASE WHEN a.activity_type IS NULL OR a.activity_type = '' THEN c.activity_type ELSE a.activity_type END AS activity_type,
      CASE WHEN a.activity_sub_type IS NULL OR a.activity_sub_type = '' THEN c.activity_sub_type ELSE a.activity_sub_type END
        AS activity_sub_type,
      a.event_id, a.revenue, a.placement_id, a.keyword_id, a.os_id, a.browser_id, a.spot_id, a.campaign_id,
      row_number() OVER (PARTITION BY a.conversion_id ORDER BY a.event_time) AS rn
    FROM site_activity a LEFT JOIN activity_categories c ON a.activity_id = c.activity_id
    WHERE a.user_id IS NOT NULL AND a.user_id <> '0'
      AND a.event_time >= TIMESTAMP '2025-03-01' AND a.event_time < TIMESTAMP '2025-05-01'
  ) WHERE rn = 1 AND activity_sub_type = 'purchase'
),
warm AS (
  SELECT DISTINCT user_id FROM conv
  WHERE event_time >= TIMESTAMP '2025-03-01' AND event_time < TIMESTAMP '2025-03-15'
),
first_conv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY event_time, conversion_id) AS rn
    FROM conv c
    WHERE event_time >= TIMESTAMP '2025-03-15' AND event_time < TIMESTAMP '2025-05-01'
      AND user_id NOT IN (SELECT user_id FROM warm)
      AND user_id IN (SELECT user_id FROM mapped)
  ) WHERE rn = 1
),
touches AS (
  SELECT * FROM mapped WHERE user_id NOT IN (SELECT user_id FROM warm)
),
converters AS (
  SELECT f.user_id, f.event_time AS conv_time, f.conversion_id
  FROM first_conv f
  WHERE EXISTS (SELECT 1 FROM touches t WHERE t.user_id = f.user_id AND t.event_time < f.event_time)
),
journeys AS (
  SELECT t.*, c.conv_time IS NOT NULL AS converted, c.conv_time, c.conversion_id
  FROM touches t LEFT JOIN converters c ON t.user_id = c.user_id
  WHERE c.conv_time IS NULL OR t.event_time < c.conv_time
),
-- Model sample: every converter and non-converters whose md5 draw is below 20 x C / N (seed 42).
jusers AS (SELECT user_id, bool_or(converted) AS converted FROM journeys GROUP BY user_id),
jcounts AS (SELECT count(*) FILTER (WHERE converted) AS c, count(*) FILTER (WHERE NOT converted) AS n FROM jusers),
draws AS (
  SELECT user_id, converted, CAST(('0x' || substr(md5('42:' || user_id), 1, 8)) AS UBIGINT) / 4294967296.0 AS draw
  FROM jusers
),
sample_users AS (
  SELECT d.user_id, d.converted FROM draws d, jcounts k WHERE d.converted OR k.n = 0 OR d.draw < 20.0 * k.c / k.n
),
sample AS (SELECT * FROM journeys WHERE user_id IN (SELECT user_id FROM sample_users)),
scale AS (
  SELECT (SELECT count(*) FROM jusers) AS a, (SELECT count(*) FROM sample_users) AS n,
         (SELECT count(*) FROM sample_users WHERE converted) AS c
),
ordered AS (
  SELECT *, CASE WHEN kind = 'click' THEN 0 ELSE 1 END AS kr FROM sample
),
profile AS (
  SELECT f.user_id, f.conversion_id, f.event_time AS conv_time, CAST(f.event_time AS DATE) AS conv_date,
         CAST(dayofweek(f.event_time) AS INTEGER) AS conv_weekday, CAST(hour(f.event_time) AS INTEGER) AS conv_hour,
         f.os_id, f.browser_id, f.placement_id, f.keyword_id, f.revenue
  FROM first_conv f WHERE f.user_id IN (SELECT user_id FROM converters)
),
last_click AS (
  SELECT p.user_id, p.conversion_id, p.conv_time, p.placement_id,
    CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.channel END AS channel,
    CASE WHEN h.placement_id IS NULL THEN 'Other' ELSE h.sub_channel END AS sub_channel
  FROM profile p LEFT JOIN hier h ON p.placement_id = h.placement_id
),
first_touch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, touch_id, channel NULLS FIRST, sub_channel NULLS FIRST) AS rn
    FROM journeys WHERE converted) WHERE rn = 1
),
costs AS (
  SELECT CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS date,
    replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS channel,
    replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS sub_channel,
    impressions, clicks, media_cost, coalesce(revenue, 0) AS revenue
  FROM channel_costs
)
