SELECT level, period, channel, sub_channel, count(DISTINCT user_id) AS users FROM (
  SELECT '1_c' AS level, NULL AS period, channel, NULL AS sub_channel, user_id FROM journeys
  UNION ALL SELECT '1_s', NULL, channel, sub_channel, user_id FROM journeys
  UNION ALL SELECT '2_c', strftime(event_time, '%Y%m'), channel, NULL, user_id FROM journeys
  UNION ALL SELECT '2_s', strftime(event_time, '%Y%m'), channel, sub_channel, user_id FROM journeys
  UNION ALL SELECT '3_c', CAST(isoyear(event_time) AS VARCHAR) || lpad(CAST(week(event_time) AS VARCHAR), 2, '0'),
                   channel, NULL, user_id FROM journeys
  UNION ALL SELECT '3_s', CAST(isoyear(event_time) AS VARCHAR) || lpad(CAST(week(event_time) AS VARCHAR), 2, '0'),
                   channel, sub_channel, user_id FROM journeys
) GROUP BY ALL
