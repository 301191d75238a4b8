, w AS (
  SELECT *, lag(sub_channel) OVER (PARTITION BY user_id ORDER BY event_time, kr, touch_id, channel NULLS FIRST, sub_channel NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, kr, touch_id, channel NULLS FIRST, sub_channel NULLS FIRST) AS rn
  FROM ordered
), s AS (SELECT * FROM w WHERE rn = 1 OR sub_channel IS DISTINCT FROM prev)
SELECT user_id,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time, kr, touch_id, channel NULLS FIRST, sub_channel NULLS FIRST) AS INTEGER) AS position,
  sub_channel AS label, converted
FROM s
