SELECT channel, sub_channel, CAST(event_time AS DATE) AS date, CAST(dayofweek(event_time) AS INTEGER) AS weekday,
       CAST(hour(event_time) AS INTEGER) AS hour, CASE WHEN converted THEN 'C' ELSE 'NC' END AS conv_flag,
       browser_id AS device_id, count(*) FILTER (WHERE kind = 'impression') AS impressions,
       count(*) FILTER (WHERE kind = 'click') AS clicks
FROM journeys GROUP BY ALL
