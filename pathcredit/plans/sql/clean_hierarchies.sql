SELECT 'placement' AS source, placement_id, campaign_id, site_id, CAST(NULL AS VARCHAR) AS match_value,
  replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS channel, replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS sub_channel FROM placement_hierarchy
UNION ALL
SELECT DISTINCT 'keyword', placement_id, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), match_value,
  replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_'), replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') FROM keyword_hierarchy
