SELECT DISTINCT keyword_id, search_campaign, search_ad_group FROM search_keywords
