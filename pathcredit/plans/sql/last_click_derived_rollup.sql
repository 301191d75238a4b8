, ld AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY CASE WHEN kind = 'click' THEN 0 ELSE 1 END, event_time DESC, touch_id DESC, channel NULLS FIRST, sub_channel NULLS FIRST) AS rn
    FROM journeys WHERE converted) WHERE rn = 1
), lp AS (SELECT channel, sub_channel, strftime(conv_time, '%Y%m') AS month, CAST(isoyear(conv_time) AS VARCHAR) || lpad(CAST(week(conv_time) AS VARCHAR), 2, '0') AS week FROM ld)
SELECT * FROM (
  SELECT '1_c' AS level, CAST(NULL AS VARCHAR) AS period, channel, CAST(NULL AS VARCHAR) AS sub_channel, count(*) AS conversions
  FROM lp GROUP BY channel
  UNION ALL
  SELECT '1_s' AS level, CAST(NULL AS VARCHAR) AS period, channel, CAST(sub_channel AS VARCHAR) AS sub_channel, count(*) AS conversions
  FROM lp GROUP BY channel, sub_channel
  UNION ALL
  SELECT '2_c' AS level, CAST(month AS VARCHAR) AS period, channel, CAST(NULL AS VARCHAR) AS sub_channel, count(*) AS conversions
  FROM lp GROUP BY channel, month
  UNION ALL
  SELECT '2_s' AS level, CAST(month AS VARCHAR) AS period, channel, CAST(sub_channel AS VARCHAR) AS sub_channel, count(*) AS conversions
  FROM lp GROUP BY channel, sub_channel, month
  UNION ALL
  SELECT '3_c' AS level, CAST(week AS VARCHAR) AS period, channel, CAST(NULL AS VARCHAR) AS sub_channel, count(*) AS conversions
  FROM lp GROUP BY channel, week
  UNION ALL
  SELECT '3_s' AS level, CAST(week AS VARCHAR) AS period, channel, CAST(sub_channel AS VARCHAR) AS sub_channel, count(*) AS conversions
  FROM lp GROUP BY channel, sub_channel, week
)
