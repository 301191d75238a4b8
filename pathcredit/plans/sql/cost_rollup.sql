, cp AS (SELECT *, strftime(date, '%Y%m') AS month, CAST(isoyear(date) AS VARCHAR) || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS week FROM costs)
SELECT * FROM (
  SELECT '1_c' AS level, CAST(NULL AS VARCHAR) AS period, channel, CAST(NULL AS VARCHAR) AS sub_channel, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(media_cost) AS media_cost, sum(revenue) AS revenue
  FROM cp GROUP BY channel
  UNION ALL
  SELECT '1_s' AS level, CAST(NULL AS VARCHAR) AS period, channel, CAST(sub_channel AS VARCHAR) AS sub_channel, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(media_cost) AS media_cost, sum(revenue) AS revenue
  FROM cp GROUP BY channel, sub_channel
  UNION ALL
  SELECT '2_c' AS level, CAST(month AS VARCHAR) AS period, channel, CAST(NULL AS VARCHAR) AS sub_channel, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(media_cost) AS media_cost, sum(revenue) AS revenue
  FROM cp GROUP BY channel, month
  UNION ALL
  SELECT '2_s' AS level, CAST(month AS VARCHAR) AS period, channel, CAST(sub_channel AS VARCHAR) AS sub_channel, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(media_cost) AS media_cost, sum(revenue) AS revenue
  FROM cp GROUP BY channel, sub_channel, month
  UNION ALL
  SELECT '3_c' AS level, CAST(week AS VARCHAR) AS period, channel, CAST(NULL AS VARCHAR) AS sub_channel, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(media_cost) AS media_cost, sum(revenue) AS revenue
  FROM cp GROUP BY channel, week
  UNION ALL
  SELECT '3_s' AS level, CAST(week AS VARCHAR) AS period, channel, CAST(sub_channel AS VARCHAR) AS sub_channel, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(media_cost) AS media_cost, sum(revenue) AS revenue
  FROM cp GROUP BY channel, sub_channel, week
)
