SELECT t.touch_id, t.user_id, t.event_time, t.kind, t.channel, t.sub_channel, t.placement_id,
       f.event_time AS conv_time, f.conversion_id
FROM touches t JOIN first_conv f ON t.user_id = f.user_id
WHERE t.event_time < f.event_time
