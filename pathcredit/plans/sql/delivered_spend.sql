, dg AS (
  SELECT date, placement_id, campaign_id, cost_method, rate, sum(conversions) AS conv, sum(clicks) AS clk,
         sum(impressions) AS imp, sum(reconciled_spend) AS reconciled
  FROM placement_delivery
  WHERE cost_method IS NOT NULL AND cost_method NOT IN ('Flat', 'Free') AND planned_spend IS NOT NULL
  GROUP BY date, placement_id, campaign_id, cost_method, rate
)
SELECT date, placement_id, campaign_id, cost_method, rate,
  CAST(CASE cost_method WHEN 'CPA' THEN rate * conv WHEN 'CPC' THEN rate * clk
       WHEN 'CPM' THEN rate * imp * 0.001 ELSE reconciled END AS DECIMAL(38, 4)) AS delivered,
  reconciled
FROM dg
