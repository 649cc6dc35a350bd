-- Spend, delivery and results per campaign in the window (exchange rate 1).
SELECT CAST(campaign_id AS VARCHAR) AS grain_value, max({'d': date, 'n': campaign_name}).n AS campaign_name,
    CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(link_clicks) AS BIGINT) AS link_clicks, CAST(sum(total_leads) AS BIGINT) AS results,
    CASE WHEN sum(impressions) <> 0 THEN CAST(sum(clicks) AS DOUBLE) / sum(impressions) END AS ctr,
    CASE WHEN sum(clicks) <> 0 THEN CAST(sum(spend) AS DOUBLE) / sum(clicks) END AS cpc,
    CASE WHEN sum(total_leads) <> 0 THEN CAST(sum(spend) AS DOUBLE) / sum(total_leads) END AS cpl
FROM w_ads WHERE date BETWEEN {since} AND {until}
GROUP BY campaign_id HAVING sum(impressions) > 0
