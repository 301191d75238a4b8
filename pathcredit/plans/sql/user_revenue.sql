SELECT f.user_id, f.revenue AS first_revenue, CAST(t.total AS DECIMAL(28,4)) AS total_revenue, t.n AS n_conversions
FROM first_conv f
JOIN (SELECT user_id, sum(revenue) AS total, count(DISTINCT conversion_id) AS n FROM conv
      WHERE event_time >= TIMESTAMP '2025-03-15' AND event_time < TIMESTAMP '2025-05-01' GROUP BY user_id) t
  ON f.user_id = t.user_id
