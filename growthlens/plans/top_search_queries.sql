-- Top ten search queries by clicks, the rest folded into Others.
, q AS (
    SELECT dimension_value AS query, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(position * impressions) AS wpos
    FROM w_web WHERE report = 'search' AND dimension_name = 'query' AND date BETWEEN {since} AND {until}
    GROUP BY dimension_value
),
r AS (SELECT *, row_number() OVER (ORDER BY clicks DESC, impressions DESC, query ASC) AS rn FROM q),
o AS (
    SELECT CAST(rn AS INTEGER) AS rank, query, clicks, impressions, wpos FROM r WHERE rn <= 10
    UNION ALL
    SELECT 11, 'Others', sum(clicks), sum(impressions), sum(wpos) FROM r WHERE rn > 10 HAVING count(*) > 0
)
SELECT rank, query, CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions,
    CASE WHEN impressions <> 0 THEN wpos / impressions END AS position
FROM o
