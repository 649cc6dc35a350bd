-- Search totals per property from device rows.
SELECT property_id, CAST(NULL AS VARCHAR) AS dimension_value, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    CASE WHEN sum(impressions) <> 0 THEN CAST(sum(clicks) AS DOUBLE) / sum(impressions) END AS ctr,
    CASE WHEN sum(impressions) <> 0 THEN sum(position * impressions) / sum(impressions) END AS position
FROM w_web WHERE report = 'search' AND dimension_name = 'device' AND date BETWEEN {since} AND {until}
GROUP BY property_id
