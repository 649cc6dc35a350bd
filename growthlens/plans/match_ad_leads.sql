-- Ad leads matched to contacts by e-mail key, else phone key.
, ml_leads AS (
    SELECT lead_id, ad_id, campaign_id, form_id, created_time,
        nullif(lower(trim(lead_email)), '') AS ek,
        CASE WHEN length(regexp_replace(lead_phone, '[^0-9]', '', 'g')) >= 8 THEN right(regexp_replace(lead_phone, '[^0-9]', '', 'g'), 9) END AS pk
    FROM w_ad_leads
),
ml_e AS (SELECT nullif(lower(trim(email)), '') AS ek, max(contact_id) AS cid FROM w_contacts GROUP BY 1),
ml_p AS (
    SELECT CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) END AS pk,
        max(contact_id) AS cid FROM w_contacts GROUP BY 1
)
SELECT l.lead_id, l.ad_id, l.campaign_id, l.form_id, coalesce(e.cid, p.cid) AS contact_id,
    CASE WHEN e.cid IS NOT NULL THEN 'email' ELSE 'phone' END AS match_method,
    CASE WHEN e.cid IS NOT NULL THEN l.ek END AS matched_email,
    CASE WHEN e.cid IS NULL THEN l.pk END AS matched_phone,
    l.created_time AS lead_created, c.date_added AS contact_created
FROM ml_leads l
LEFT JOIN ml_e e ON e.ek = l.ek AND e.ek IS NOT NULL
LEFT JOIN ml_p p ON p.pk = l.pk AND p.pk IS NOT NULL
JOIN w_contacts c ON c.contact_id = coalesce(e.cid, p.cid)
