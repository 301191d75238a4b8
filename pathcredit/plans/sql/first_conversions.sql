SELECT user_id, conversion_id, event_time AS conv_time, revenue, placement_id, keyword_id, os_id, browser_id
FROM first_conv
