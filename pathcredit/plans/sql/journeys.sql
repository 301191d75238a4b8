SELECT touch_id, user_id, event_time, kind, channel, sub_channel, placement_id, os_id, browser_id, city_id,
       converted, conv_time, conversion_id
FROM journeys
