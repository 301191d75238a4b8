SELECT touch_id, user_id, event_time, kind, placement_id, channel, sub_channel, keyword_id, os_id, browser_id, city_id
FROM mapped
