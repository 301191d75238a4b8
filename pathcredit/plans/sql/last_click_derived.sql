SELECT user_id, conv_time, touch_id, kind, channel, sub_channel FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY CASE WHEN kind = 'click' THEN 0 ELSE 1 END, event_time DESC, touch_id DESC, channel NULLS FIRST, sub_channel NULLS FIRST) AS rn
  FROM journeys WHERE converted) WHERE rn = 1
