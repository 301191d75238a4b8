, dg AS (
  SELECT date, placement_id, campaign_id, cost_method, rate, sum(conversions) AS conv, sum(clicks) AS clk,
         sum(impressions) AS imp, sum(reconciled_spend) AS reconciled
  FROM placement_delivery
  WHERE cost_method IS NOT NULL AND cost_method NOT IN ('Flat', 'Free') AND planned_spend IS NOT NULL
  GROUP BY date, placement_id, campaign_id, cost_method, rate
), ds AS (
  SELECT *, CASE cost_method WHEN 'CPA' THEN rate * conv WHEN 'CPC' THEN rate * clk
       WHEN 'CPM' THEN rate * imp * 0.001 ELSE reconciled END AS delivered FROM dg
), ph AS (
  SELECT DISTINCT campaign_id, placement_id, replace(replace(replace(replace(channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS channel, replace(replace(replace(replace(sub_channel, '''', ''), '+', ''), ' ', '_'), '-', '_') AS sub_channel
  FROM placement_hierarchy
)
SELECT ds.date, ph.channel, ph.sub_channel, sum(ds.imp) AS impressions, sum(ds.clk) AS clicks,
  CAST(sum(CASE WHEN ds.reconciled <> 0 THEN ds.reconciled ELSE ds.delivered END) AS DECIMAL(38, 4)) AS media_cost
FROM ds JOIN ph ON ds.campaign_id = ph.campaign_id AND ds.placement_id = ph.placement_id
GROUP BY ds.date, ph.channel, ph.sub_channel
