, nv AS (SELECT user_id, CAST(count(DISTINCT city_id) AS INTEGER) AS n_values FROM journeys GROUP BY user_id)
SELECT n.n_values, j.channel, j.sub_channel, count(DISTINCT j.user_id) AS users, count(*) FILTER (WHERE j.converted) AS conv
FROM journeys j JOIN nv n ON j.user_id = n.user_id GROUP BY n.n_values, j.channel, j.sub_channel
