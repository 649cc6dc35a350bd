-- Lead results and spend of lead campaigns, paid-social deals and costs, current and prior.
, periods AS (SELECT 'current' AS tag, {since} AS s, {until} AS u UNION ALL SELECT 'prior', {prior_since}, {prior_until}),
ad AS (
    SELECT p.tag,
        CAST(sum(total_leads) FILTER (WHERE objective IN ('OUTCOME_LEADS', 'LEAD_GENERATION', 'OUTCOME_SALES', 'CONVERSIONS', 'LEADS')) AS BIGINT) AS lead_results,
        CAST(sum(spend) FILTER (WHERE objective IN ('OUTCOME_LEADS', 'LEAD_GENERATION', 'OUTCOME_SALES', 'CONVERSIONS', 'LEADS')) AS DECIMAL(14,2)) AS lead_spend,
        CAST(sum(spend) AS DECIMAL(14,2)) AS total_spend
    FROM w_ads a JOIN periods p ON a.date BETWEEN p.s AND p.u GROUP BY p.tag
),
op AS (
    SELECT p.tag, count(*) AS paid_social_opps FROM w_opps o JOIN periods p ON CAST(o.created_at + INTERVAL 10 HOUR AS DATE) BETWEEN p.s AND p.u
    WHERE o.canonical_source = 'meta_paid' GROUP BY p.tag
),
b AS (
    SELECT p.tag, CAST(coalesce(lead_results, 0) AS BIGINT) AS lead_results, coalesce(lead_spend, CAST(0 AS DECIMAL(14,2))) AS lead_spend,
        coalesce(total_spend, CAST(0 AS DECIMAL(14,2))) AS total_spend, CAST(coalesce(paid_social_opps, 0) AS BIGINT) AS paid_social_opps
    FROM periods p LEFT JOIN ad USING (tag) LEFT JOIN op USING (tag)
)
SELECT tag, lead_results, lead_spend, total_spend, paid_social_opps,
    CASE WHEN lead_results <> 0 THEN CAST(lead_spend AS DOUBLE) / lead_results END AS cpl_main,
    CASE WHEN paid_social_opps <> 0 THEN CAST(total_spend AS DOUBLE) / paid_social_opps END AS cpl_secondary,
    CASE WHEN tag = 'current' AND pr <> 0 THEN CAST(total_spend - pr AS DOUBLE) / CAST(pr AS DOUBLE) END AS pct_change_spend
FROM b, (SELECT total_spend AS pr FROM b WHERE tag = 'prior')
