SELECT conversion_id, user_id, event_time, activity_id, activity_type, activity_sub_type, event_id, revenue,
       placement_id, keyword_id, os_id, browser_id
FROM conv
