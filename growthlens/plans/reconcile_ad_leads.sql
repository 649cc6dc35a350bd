-- Platform-reported leads against matched CRM leads per campaign.
, ml_leads AS (
    SELECT lead_id, campaign_id, created_time, nullif(lower(trim(lead_email)), '') AS ek,
        CASE WHEN length(regexp_replace(lead_phone, '[^0-9]', '', 'g')) >= 8 THEN right(regexp_replace(lead_phone, '[^0-9]', '', 'g'), 9) END AS pk
    FROM w_ad_leads
),
ml_e AS (SELECT nullif(lower(trim(email)), '') AS ek, max(contact_id) AS cid FROM w_contacts GROUP BY 1),
ml_p AS (
    SELECT CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) END AS pk,
        max(contact_id) AS cid FROM w_contacts GROUP BY 1
),
bridge AS (
    SELECT l.campaign_id, l.created_time, coalesce(e.cid, p.cid) AS contact_id
    FROM ml_leads l LEFT JOIN ml_e e ON e.ek = l.ek AND e.ek IS NOT NULL LEFT JOIN ml_p p ON p.pk = l.pk AND p.pk IS NOT NULL
    WHERE coalesce(e.cid, p.cid) IS NOT NULL AND l.campaign_id IS NOT NULL
),
od AS (
    SELECT contact_id, bool_or(CAST(created_at + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}) AS new_deal,
        bool_or(CAST(created_at + INTERVAL 10 HOUR AS DATE) < {since}) AS old_deal
    FROM w_opps WHERE contact_id IS NOT NULL GROUP BY contact_id
),
cr AS (SELECT contact_id, CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until} AS created_in FROM w_contacts),
crm AS (
    SELECT b.campaign_id, count(DISTINCT b.contact_id) AS crm_leads FROM bridge b LEFT JOIN od USING (contact_id) LEFT JOIN cr USING (contact_id)
    WHERE coalesce(od.new_deal, false)
       OR (coalesce(od.old_deal, false) AND CAST(b.created_time + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until})
       OR (coalesce(cr.created_in, false) AND od.new_deal IS NULL)
    GROUP BY b.campaign_id
),
plat AS (SELECT campaign_id, CAST(sum(total_leads) AS BIGINT) AS platform_leads FROM w_ads WHERE date BETWEEN {since} AND {until} GROUP BY campaign_id)
SELECT coalesce(p.campaign_id, c.campaign_id) AS campaign_id, CAST(coalesce(platform_leads, 0) AS BIGINT) AS platform_leads,
    CAST(coalesce(crm_leads, 0) AS BIGINT) AS crm_leads, CAST(coalesce(platform_leads, 0) - coalesce(crm_leads, 0) AS BIGINT) AS gap
FROM plat p FULL JOIN crm c ON c.campaign_id = p.campaign_id
