-- Spend of each campaign in the window beside the net payments of the contacts it brought in.
, by_email AS (
    SELECT lower(trim(email)) AS k, max(contact_id) AS contact_id FROM w_contacts WHERE lower(trim(email)) <> '' GROUP BY 1
),
by_phone AS (
    SELECT right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS k, max(contact_id) AS contact_id
    FROM w_contacts WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9 GROUP BY 1
),
matched AS (
    SELECT l.lead_id, l.campaign_id, l.created_time, coalesce(e.contact_id, p.contact_id) AS contact_id
    FROM w_ad_leads l LEFT JOIN by_email e ON e.k = lower(trim(l.lead_email))
    LEFT JOIN by_phone p ON length(regexp_replace(l.lead_phone, '[^0-9]', '', 'g')) >= 9 AND p.k = right(regexp_replace(l.lead_phone, '[^0-9]', '', 'g'), 9)
),
owners AS (
    SELECT contact_id, campaign_id FROM matched
    WHERE contact_id IS NOT NULL AND campaign_id IS NOT NULL AND CAST(created_time + INTERVAL 10 HOUR AS DATE) <= {until}
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY created_time DESC, lead_id DESC) = 1
),
paid AS (SELECT contact_id, sum(net) AS net FROM w_payments WHERE CAST(created_at AS DATE) BETWEEN {since} AND {until} GROUP BY contact_id),
brought AS (
    SELECT campaign_id, count(*) AS contacts, count(*) FILTER (WHERE net > 0) AS payers, coalesce(sum(net), 0) AS revenue
    FROM owners LEFT JOIN paid USING (contact_id) GROUP BY campaign_id
),
spent AS (SELECT campaign_id, CAST(sum(spend) AS DOUBLE) AS spend FROM w_ads WHERE date BETWEEN {since} AND {until} GROUP BY campaign_id)
SELECT campaign_id, coalesce(spend, 0.0) AS spend, coalesce(contacts, 0) AS contacts, coalesce(payers, 0) AS payers, coalesce(revenue, 0.0) AS revenue,
    CASE WHEN coalesce(spend, 0) <> 0 THEN coalesce(revenue, 0.0) / spend END AS roas
FROM spent FULL JOIN brought USING (campaign_id)
