, known AS (
  SELECT replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS channel, replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS sub_channel FROM placement_hierarchy
  UNION SELECT replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_'), replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') FROM keyword_hierarchy
), seen AS (SELECT DISTINCT channel, sub_channel FROM journeys),
allp AS (SELECT channel, sub_channel FROM known UNION SELECT channel, sub_channel FROM seen)
SELECT a.channel, a.sub_channel,
  EXISTS (SELECT 1 FROM known k WHERE k.channel IS NOT DISTINCT FROM a.channel AND k.sub_channel IS NOT DISTINCT FROM a.sub_channel) AS in_hierarchy,
  EXISTS (SELECT 1 FROM seen s WHERE s.channel IS NOT DISTINCT FROM a.channel AND s.sub_channel IS NOT DISTINCT FROM a.sub_channel) AS observed
FROM allp a
