, fc AS (
  SELECT user_id, sub_channel || CASE WHEN kind = 'click' THEN '_1' ELSE '_2' END AS feature, count(*) AS n,
         CAST(bool_or(converted) AS INTEGER) AS conv
  FROM sample GROUP BY user_id, feature
)
SELECT user_id, feature, n FROM fc
