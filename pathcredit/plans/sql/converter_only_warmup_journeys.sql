SELECT touch_id, user_id, event_time, kind, channel, sub_channel, converted, conv_time FROM journeys
WHERE event_time >= TIMESTAMP '2025-03-15' OR user_id IN (SELECT user_id FROM first_conv)
