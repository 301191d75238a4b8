SELECT user_id FROM warm
