-- Current daily campaign rows of the search-ads platform, cost in currency units.
SELECT customer_id, campaign_id, campaign_name, date, CAST(coalesce(cost_micros, 0) AS DECIMAL(25,0)) / 1000000 AS spend,
    coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(conversions, 0) AS conversions, coalesce(conversions_value, 0) AS conversions_value
FROM (SELECT * REPLACE (CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date) FROM search_ads)
WHERE date IS NOT NULL AND customer_id IS NOT NULL AND campaign_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id, date ORDER BY landed_at DESC, cost_micros DESC NULLS LAST,
    campaign_name DESC NULLS LAST, status DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
    conversions DESC NULLS LAST, conversions_value DESC NULLS LAST) = 1
